"""Tests for decontamination, using documents with injected items from a synthetic benchmark."""

from __future__ import annotations

import random

import pytest

from fleetwake.llm import decontamination
from fleetwake.llm.decontamination import drop_contaminated, flag_contamination
from tests.compare import assert_rows_equal, configured
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} rides {2} {4} before {1} joins, and then {0} rides {3} {4} with {1}. How far did {0} ride without {1}?"
QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", 12, 30, "km")
ARITHMETIC_QUESTION = "Compute 17 + 4 * 12 - 9 / 3 + 28 * 2 - 15 + 6 * 7 - 1 + 5"
SHORT_QUESTION = "what lives under blue bridges?"
PASSAGE = generate_prose(random.Random(7), 6)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ARITHMETIC_QUESTION),
    (3, SHORT_QUESTION),
    (None, PASSAGE),
    (4, None),
    (5, ""),
    (6, "the of"),
]

# Maps each injected text to the id of the matching benchmark item and whether its values were altered.
CONTAMINATED_CASES = {
    QUESTION: (1, False),
    QUESTION.upper(): (1, False),
    QUESTION.title(): (1, False),
    QUESTION.lower().replace(",", "").replace(" ", " \n "): (1, False),
    QUESTION_TEMPLATE.format("Zoë", "McKay", "1,250.5", "seven", "miles"): (1, True),
    QUESTION_TEMPLATE.format("Bob", "Ann", 30, 12, "km"): (1, True),
    ARITHMETIC_QUESTION: (2, False),
    SHORT_QUESTION.capitalize(): (3, False),
    " ".join(PASSAGE.split()[9:24]): (None, False),
}
CLEAN_TEXTS = [
    "Cy rides 1 km before Di joins, and then Ed rides 1 mile with Flo. How far did Gus ride without Cy?",
    "Total 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
    "what lives under red bridges?",
    " ".join(PASSAGE.split()[9:18]),
    "the of",
]


# With sieve_bits=1 the prefilter has only two longs and is saturated, as it would be for a huge benchmark.
@pytest.mark.parametrize("sieve_bits", [decontamination.SIEVE_BITS, 1])
def test_flags_copies_and_consistent_substitutions_but_not_near_misses(
    spark, monkeypatch, sieve_bits
):
    rng = random.Random(1)
    injected_texts = [*CONTAMINATED_CASES, *CLEAN_TEXTS]
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_prose(rng, 3)} {text} {generate_prose(rng, 3)}")
            for n, text in enumerate(injected_texts)
        ],
    )
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = flag_contamination(docs, table(spark, ITEM_SCHEMA, BENCHMARK)).collect()

    actual = {
        injected_texts[row.doc_id]: [(leak.item_id, leak.altered) for leak in row.leaks]
        for row in rows
    }
    assert actual == {
        text: [CONTAMINATED_CASES[text]] if text in CONTAMINATED_CASES else []
        for text in injected_texts
    }
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    assert all(leak.coverage == 1 for row in rows for leak in row.leaks if leak.item_id)


@pytest.mark.parametrize("sieve_bits", [decontamination.SIEVE_BITS, 1])
def test_flags_items_with_many_substituted_values(spark, monkeypatch, sieve_bits):
    race_template = (
        "{} walks {} km in {} hours. {} walks {} km in {} hours. Who is faster?"
    )
    series_template = "take all of {} and add them"
    items = [
        "Ann drives 12 km in 3 hours",
        race_template.format("Ann", 12, 3, "Bob", 20, 4),
        series_template.format(list(range(20))),
        "Convert 12 km to miles",
        "10 20 30 40 50",
    ]
    expected = {
        items[0]: [(0, 7, False)],
        "Bob drives 40 miles in 5 days": [(0, 7, True)],
        race_template.format("Cy", 7, 2, "Di", 9, 5): [(1, 17, True)],
        series_template.format(list(range(50, 70))): [(2, 26, True)],
        "Convert 7 kg to pounds": [(3, 5, True)],
        items[4]: [(4, 5, False)],
        "Bob swims 40 miles in 5 days": [],
        race_template.format("Cy", 7, 7, "Cy", 7, 7): [],
        series_template.format(list(range(50, 69))): [],
        "Add 7 kg to pounds": [],
    }
    rng = random.Random(2)
    injected_texts = list(expected)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_prose(rng, 3)} {text} {generate_prose(rng, 3)}")
            for n, text in enumerate(injected_texts)
        ],
    )
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    rows = flag_contamination(
        docs, table(spark, ITEM_SCHEMA, enumerate(items))
    ).collect()
    actual = {
        injected_texts[row.doc_id]: [
            (leak.item_id, leak.tokens, leak.altered) for leak in row.leaks
        ]
        for row in rows
    }
    assert actual == expected


def test_drop_contaminated_checks_full_text_per_row_and_preserves_columns(spark):
    contaminated_rows = [
        (None, QUESTION),
        (4, QUESTION),
        (4, QUESTION),
        (8, f"{LONG_TEXT} {QUESTION}"),
        (9, QUESTION * 50),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (10, ",".join(["1"] * 20_000))]
    docs, expected = (
        with_conflicting_columns(make_documents_df(spark, rows), "leaks")
        for rows in (clean_rows + contaminated_rows, clean_rows)
    )
    assert_rows_equal(
        drop_contaminated(
            docs,
            with_conflicting_columns(table(spark, ITEM_SCHEMA, BENCHMARK), "doc_id"),
        ),
        expected,
    )


def test_handles_empty_benchmark_and_empty_input(spark, no_docs):
    flagged = flag_contamination(
        make_documents_df(spark, [(1, QUESTION)]), table(spark, ITEM_SCHEMA, [])
    )
    assert flagged.collect() == [(1, QUESTION, False, [])]
    assert flag_contamination(no_docs, table(spark, ITEM_SCHEMA, BENCHMARK)).isEmpty()
