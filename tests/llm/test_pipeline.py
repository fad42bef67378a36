"""End-to-end pipeline tests on a corpus with a known expected outcome for every document."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from fleetwake.llm.common.execution import store
from fleetwake.llm.dataset import BLOCK_DOCS, MIXING_TEMPERATURE
from fleetwake.llm.mixing import mix_sources, compute_temperature_weights
from tests.compare import configured
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_junk_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, docs, labels, benchmark_items) -> str:
    rows = [(doc_id, text, None, source, None) for doc_id, text, source in docs]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, rows), "score", "leaks", "selected", "slot"
        ),
        "labels": table(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": table(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_prose(rng, 3)
    clean_rows = [
        (n, generate_prose(rng, rng.randint(3, 30)), "hot" if n % 4 else "abc"[n % 3])
        for n in range(100, 340)
    ]
    expected_removed = {
        "quality": [(n, generate_junk_text(rng), "a") for n in range(400, 460)],
        "near_duplicates": [
            (500, clean_rows[0][1], "b"),
            (501, clean_rows[1][1].replace(". ", ".\n", 1), "hot"),
        ],
        "decontamination": [(600, f"{generate_prose(rng)} {benchmark_item}", "c")],
    }
    labels = [(row[0], 1, 0) for row in clean_rows[::2]] + [
        (row[0], 0, 0) for row in expected_removed["quality"][:45]
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + sum(expected_removed.values(), []),
        labels,
        [benchmark_item],
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, removed = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        input_rows, docs = docs.select("doc_id", "source").collect(), store(
            stage(spark, docs, folder), name
        )
        removed[name] = Counter(input_rows) - Counter(
            docs.select("doc_id", "source").collect()
        )

    for name, rows in expected_removed.items():
        assert {doc.doc_id for doc in removed[name]} == {row[0] for row in rows}
    # The "hot" source is 3x the average size, so its weight is sqrt(3) versus 1 for the other three combined.
    retained_hot_count = 180 - removed["mixing"].total()
    hot_share = 3**0.5 / (3**0.5 + 1)
    assert {doc.source for doc in removed["mixing"]} == {"hot"}
    assert abs(retained_hot_count - hot_share * (retained_hot_count + 60)) < BLOCK_DOCS
    assert not removed["sharding"] and {row.shard for row in docs.collect()} == set(
        range(8)
    )


def test_shards_preserve_mixture_order(spark, tmp_path):
    docs = table(
        spark,
        "doc_id long, source string",
        [(n, "hot" if n % 4 else "abc"[n % 3]) for n in range(400)],
    )
    schedule = mix_sources(
        docs, compute_temperature_weights(docs, MIXING_TEMPERATURE), BLOCK_DOCS
    ).where("selected")
    position_by_id = {
        row.doc_id: (row.slot, row.slot_offset) for row in schedule.collect()
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = store(corpus_pipeline.mix(spark, docs, str(tmp_path)), "mixing")
    sharded = (
        corpus_pipeline.shard(spark, mixed, str(tmp_path))
        .toPandas()
        .sort_values("slot")
    )

    assert len(mixed.inputFiles()) > 1 and sorted(sharded.doc_id) == sorted(
        position_by_id
    )
    assert all(
        ids.tolist() == sorted(ids, key=position_by_id.get)
        for _, ids in sharded.groupby("shard").doc_id
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_removes_only_duplicates_without_labels_or_benchmark(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, [(*row, None) for row in rows], [], [])
    actual = corpus_pipeline.run(spark, folder).select("doc_id", "text").collect()
    assert Counter(map(tuple, actual)) == Counter(
        set(rows) - {(2, ""), (3, " \t\n"), (None, None)}
    )
