"""Tests for ingestion from API snapshots to messages to bronze. Malformed responses and bytes are synthetic."""

from __future__ import annotations

import json

from fleetwake.operators.audit import detect_outages
from fleetwake.operators.ingest import to_bronze, split_snapshots
from fleetwake.plans.bronze import ingest_bronze, publish_snapshots
from fleetwake.schemas import BRONZE
from fleetwake.sources.feed import (
    MessageLog,
    land_snapshots,
    read_messages,
    read_snapshots,
)
from fleetwake.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import utc_time, make_df

MESSAGE_SCHEMA = "value binary, timestamp timestamp"


def test_split_snapshots_emits_one_json_string_per_element(spark):
    body = '{"result": [{"Lines": "9"}, {"Lines": "9"}, null, 7, "say \\"hi\\"", "{}", [1], true]}'
    elements = [
        row.json_body
        for row in split_snapshots(make_df(spark, "body string", [(body,)])).collect()
    ]
    assert elements == [
        '{"Lines":"9"}',
        '{"Lines":"9"}',
        "",
        "7",
        '"say \\"hi\\""',
        '"{}"',
        "[1]",
        "true",
    ]


def test_split_snapshots_drops_malformed_responses(spark):
    bodies = [
        None,
        "",
        "junk",
        "{}",
        '{"result":"error"}',
        '{"result":[{"a":1}',
        '[{"result":[1]}]',
        '{"result":{}}',
    ]
    assert split_snapshots(
        make_df(spark, "body string", [(body,) for body in bodies])
    ).isEmpty()


def test_to_bronze_keeps_all_messages_and_replaces_invalid_utf8(spark):
    values = [None, b"", b"a\xffb", "\u017c".encode(), b"twice", b"twice"]
    bronze_df = to_bronze(
        make_df(spark, MESSAGE_SCHEMA, [(value, utc_time()) for value in values]),
        utc_time("09:00:00"),
    )
    expected_bodies = [None, "", "a\ufffdb", "\u017c", "twice", "twice"]
    assert_rows_equal(
        bronze_df,
        [(body, utc_time(), utc_time("09:00:00")) for body in expected_bodies],
    )


def test_read_snapshots_supports_line_delimited_and_whole_file_modes(spark, tmp_path):
    (tmp_path / "responses.json").write_text('{"result":[1]}\n{"result":[2]}')
    assert read_snapshots(spark, str(tmp_path), separator="\n").count() == 2
    assert read_snapshots(spark, str(tmp_path), whole_file=True).count() == 1


def test_publish_snapshots_preserves_unknown_fields_in_multiline_response(spark, lake):
    ping = {"Lines": "9", "Lat": 43.0725, "Doors": {"open": [1, 2]}}
    land_snapshots(
        make_df(spark, "body string", [(json.dumps({"result": [ping]}, indent=2),)]),
        lake.path("landing"),
    )
    for _ in range(2):
        snapshots_df = read_snapshots(spark, lake.path("landing"), streaming=True)
        publish_snapshots(snapshots_df, lake.message_log, lake.checkpoint("messages"))
    messages = collect_sorted_rows(
        read_messages(spark, lake.message_log, streaming=False)
    )
    assert [json.loads(value) for value, _ in messages] == [ping]


def test_ingest_bronze_appends_only_new_messages(spark, lake):
    log = MessageLog(lake.path("log"), "orc")
    for hour, values in enumerate([[b"a", b"a"], [b"a", b"b"], []]):
        make_df(
            spark, MESSAGE_SCHEMA, [(value, utc_time()) for value in values]
        ).write.mode("append").orc(log.location)
        ingest_bronze(
            spark,
            log,
            lake.bronze,
            lake.checkpoint("bronze"),
            utc_time(f"1{hour}:00:00"),
        )
    first_run_time = utc_time("10:00:00")
    second_run_time = utc_time("11:00:00")
    bronze_df = read_table(spark, lake.bronze).drop("event_timestamp")
    expected = [
        ("a", first_run_time),
        ("a", first_run_time),
        ("a", second_run_time),
        ("b", second_run_time),
    ]
    assert_rows_equal(
        bronze_df, [(body, run_time, run_time.date()) for body, run_time in expected]
    )


def test_kafka_log_defaults_to_earliest_offset_and_hides_options_in_repr():
    # Dummy credential, for testing only.
    log = MessageLog("pings", "kafka", {"kafka.sasl.jaas.config": "not-a-real-secret"})
    defaults = {
        "subscribe": "pings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert log.read_options() == {**defaults, **log.options}
    assert log.write_options() == {"topic": "pings", **log.options}
    assert "not-a-real-secret" not in repr(log)


def test_split_snapshots_drops_responses_with_trailing_content(spark):
    # These responses are deliberately corrupted.
    valid_body = '{"result":[{"Lat":1}]}'
    bodies = [
        valid_body,
        valid_body + ',"x":1',
        valid_body + ',"complete":true} junk',
        '{"result":[{"Lat":NaN}]}',
    ]
    assert_rows_equal(
        split_snapshots(make_df(spark, "body string", [(body,) for body in bodies])),
        [('{"Lat":1}',)],
    )


def test_detect_outages_reports_broker_and_landing_gaps(spark):
    minute_offsets = [(0, 10), (10, 10), (25, 25), (45, 70), (60, 70)]
    rows = [
        ("{}", utc_time(plus=60 * sent), utc_time(plus=60 * ingested))
        for sent, ingested in minute_offsets
    ]
    expected = [
        ("broker", utc_time("08:25:00"), utc_time("08:45:00"), 1_200),
        ("landing", utc_time("08:25:00"), utc_time("09:10:00"), 2_700),
    ]
    assert_rows_equal(detect_outages(make_df(spark, BRONZE, rows)), expected)
