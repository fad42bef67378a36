"""Detect benchmark contamination in a corpus, including items with substituted numbers, names or units.

"Ann drives 12 km in 3 hours" and "Bob drives 40 miles in 5 days" have the same *template*: name, drives, number, unit,
in, number, unit. Documents and items are normalized to templates of literal words and placeholders (slots), then
joined on the hashes of their sliding token windows. A *dense* window, which is mostly placeholders, is also joined as
a longer *extended window*, up to the length of the whole item.

The windows that an item shares with a document at the same offset form an *alignment*, which maps the item's slot
values to the document's. Rewriting a question with new values gives a one-to-one mapping, so an alignment is accepted
if its mapping is consistent. Verbatim windows are always accepted.

Case, punctuation and whitespace are ignored, except that mixed-case words are treated as names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.counting import bit_mask
from fleetwake.llm.common.columns import document_key
from fleetwake.llm.common.execution import store

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    mph kph knots
    ° degree degrees celsius fahrenheit kelvin
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees
    % percent
""".split()

# A token is a number, a word, a single Japanese or Chinese character, or a unit symbol.
_CJK_RANGES = r"぀-ヿ一-鿿"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,8}}|[{_CJK_RANGES}°$€£¥%]"

# Templates encode placeholders as these small integers and literal words as negative hashes.
_NUMBER, _UNIT, _NAME = range(3)
_SIGN_BIT = -(2**63)

# Benchmark windows are broadcast as a Bloom filter capped at 2 ** SIEVE_BITS longs. Even with twenty million benchmark
# windows, it filters out 99% of the corpus windows before the shuffle.
SIEVE_BITS = 22

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, tokens: int, coverage: double, altered: boolean>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for deciding whether a document contains a benchmark item.

    A window has ``window`` tokens, or all tokens of a shorter item. With fewer than ``min_words`` literal words, its
    template is too generic. If its values were changed, it only matches as part of an extended window with that many
    literal words, or of the whole item if the item has fewer. Items shorter than ``min_words`` tokens are ignored.

    An item with at most one literal word, such as "Convert 12 km to miles", is identified by its capitalized words, so
    only its numbers and units may change. An item consisting only of numbers and units must match verbatim.

    An alignment is consistent if each side has at least ``min_consistency`` times as many distinct slot values as there
    are distinct value pairs. A document contains an item if the accepted windows cover at least ``min_tokens`` of the
    item's tokens, or at least the fraction ``min_coverage`` of them.
    """

    window: int = 8
    min_words: int = 4
    min_consistency: float = 0.9
    min_tokens: int = 13
    min_coverage: float = 0.8
    number_words: Sequence[str] = tuple(NUMBER_WORDS)
    units: Sequence[str] = tuple(UNITS)

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError(
                "A window must have room for its ordinary words, and needs at least one"
            )


def _build_templates(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Tokenize rows of ``owner`` and ``text`` into lowercase ``words`` and their ``template``."""

    def encode_token(token: Column, word: Column) -> Column:
        return (
            F.when(
                ((word >= "0") & (word < ":")) | word.isin(*config.number_words),
                _NUMBER,
            )
            .when(word.isin(*config.units), _UNIT)
            .when((token != word) & (token != F.upper(token)), _NAME)
            .otherwise(F.xxhash64(word).bitwiseOR(_SIGN_BIT))
        )

    # Normalize ß to ss because it uppercases to SS.
    normalized = F.replace(F.coalesce("text", F.lit("")), F.lit("ß"), F.lit("ss"))
    tokens = texts.select(
        "owner",
        F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    words = tokens.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return words.select(
        "owner", "words", F.zip_with("tokens", "words", encode_token).alias("template")
    )


def _explode_windows(templates: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode to one row per window of ``length`` tokens, with its ``position``, a ``dense`` flag and two hashes.

    ``head`` is the hash of the window's template. ``hash`` is the same, except that dense windows hash their words.
    """
    position = F.col("position")
    length = F.col("length")
    last_start = F.size("words") - length
    windows = templates.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )

    # Unroll per token so that codegen fuses this with the join and allocates no array per window.
    tokens = [
        F.when(length > offset, F.get("template", position + offset))
        for offset in range(config.window)
    ]
    is_dense = (
        reduce(add, (F.when(token < 0, 1).otherwise(0) for token in tokens))
        < config.min_words
    )
    window_hash = F.when(is_dense, F.xxhash64(_slice_window("words"))).otherwise(
        F.xxhash64(*tokens)
    )
    return windows.withColumns(
        {"dense": is_dense, "head": F.xxhash64(*tokens), "hash": window_hash}
    )


def _slice_window(name: str) -> Column:
    return F.slice(name, F.col("position") + 1, F.col("length"))


def _extend_dense_windows(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Extend dense benchmark windows to the right, then to the left, until they contain enough literal words."""
    position = F.col("position")
    min_words = config.min_words
    literal_idx = F.col("marks")
    literal_idx_expr = F.array_compact(
        F.transform("template", lambda token, i: F.when(token < 0, i))
    )
    dense_windows = windows.filter("dense").withColumn("marks", literal_idx_expr)
    eligible = dense_windows.filter(
        (F.size(literal_idx) > 0) | F.array_contains("template", _NAME)
    )

    has_min_words = F.size(literal_idx) >= min_words
    start = F.when(
        has_min_words,
        F.least(position, F.get(literal_idx, F.size(literal_idx) - min_words)),
    ).otherwise(0)
    min_end = F.get(F.filter(literal_idx, lambda i: i >= start), min_words - 1) + 1
    end = F.when(
        has_min_words, F.greatest(position + F.col("length"), min_end)
    ).otherwise(F.size("words"))
    extended = eligible.withColumns(
        {"position": start, "length": end - start, "by_names": F.size(literal_idx) <= 1}
    )
    template = _slice_window("template")
    return extended.withColumns(
        {
            "head": F.xxhash64(F.slice(template, 1, config.window)),
            "hash": F.xxhash64(template),
        }
    )


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index regular and extended benchmark windows by every hash a copy can have. Only extended ones have a ``head``.

    Name detection depends on case: single-case text has no names, while in title case every word looks like one. Each
    item is therefore indexed as written (with its first letter in either case), in lowercase, and by its words alone.
    """
    first = F.left("text", F.lit(1))
    rest = F.substr("text", F.lit(2))
    cases = F.array(
        F.concat(F.upper(first), rest), F.concat(F.lower(first), rest), F.lower("text")
    )
    variants = benchmark.select(
        document_key("item_id").alias("owner"),
        F.explode(F.array_distinct(cases)).alias("text"),
    )
    num_tokens = F.size("words")
    templates = _build_templates(variants, config).filter(
        num_tokens >= config.min_words
    )
    with_lengths = templates.withColumns(
        {
            "owner": F.struct("owner", num_tokens.alias("size")),
            "length": F.least(num_tokens, F.lit(config.window)),
        }
    )
    windows = _explode_windows(with_lengths, config)
    words = _slice_window("words")
    template = _slice_window("template")
    regular_windows = windows.drop("head").withColumn(
        "hash", F.explode(F.array("hash", F.xxhash64(words)))
    )
    names = F.zip_with(
        words, template, lambda word, token: F.when(token == _NAME, word)
    )
    return (
        regular_windows.unionByName(
            _extend_dense_windows(windows, config), allowMissingColumns=True
        )
        .select(
            "hash",
            "head",
            F.col("owner.owner").alias("item"),
            F.col("owner.size").alias("item_size"),
            F.col("position").alias("item_position"),
            words.alias("item_words"),
            F.zip_with(
                words, template, lambda word, token: F.when(token >= 0, word)
            ).alias("item_slots"),
            F.when(F.col("by_names"), names).alias("item_names"),
        )
        .distinct()
    )


def _bloom_filter_join(
    windows: DataFrame, index: DataFrame, key: str, how: str, *agg_exprs: Column
) -> DataFrame:
    """Broadcast-join windows to a Bloom filter on the index's ``key``. A few false positives may match.

    Each key sets four bits of one long. ``agg_exprs`` aggregate the index rows that map to the same long.
    """
    cell = F.shiftrightunsigned(key, 64 - SIEVE_BITS)
    mask = reduce(
        Column.bitwiseOR,
        (bit_mask(F.shiftright(key, 6 * i).bitwiseAND(63)) for i in range(4)),
    )
    bloom_filter = index.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("bits"), *agg_exprs
    )
    join_condition = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    return windows.join(F.broadcast(bloom_filter), join_condition, how)


def _with_extended_windows(windows: DataFrame, extended_index: DataFrame) -> DataFrame:
    """Where a document window matches the prefix of extended benchmark windows, add windows of those lengths."""
    joined = _bloom_filter_join(
        windows,
        extended_index,
        "head",
        "left",
        F.collect_set(F.size("item_words")).alias("lengths"),
    )
    lengths = F.concat(F.array(F.lit(0)), F.col("lengths"))
    # An extended length of 0 denotes the original window.
    candidates = joined.withColumn(
        "stretch", F.explode(F.coalesce(lengths, F.array(F.lit(0))))
    )
    extended_len = F.col("stretch")
    extended = candidates.withColumn(
        "length", F.when(extended_len > 0, extended_len).otherwise(F.col("length"))
    )
    in_bounds = extended.filter(F.col("position") + F.col("length") <= F.size("words"))
    return in_bounds.withColumn(
        "hash",
        F.when(extended_len > 0, F.xxhash64(_slice_window("template"))).otherwise(
            F.col("hash")
        ),
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document windows to benchmark windows on their hash, including extended windows."""
    index = store(_build_benchmark_index(benchmark, config), "benchmark")
    length = F.least(F.size("item_words"), F.lit(config.window))
    lengths, num_extended = index.agg(F.collect_set(length), F.count("head")).first()

    templates = _build_templates(
        docs.select(document_key().alias("owner"), "text"), config
    )
    with_lengths = templates.withColumn(
        "length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    )
    windows = _explode_windows(with_lengths, config)
    if num_extended:
        windows = _with_extended_windows(
            windows, index.filter(F.col("head").isNotNull())
        )
    doc_windows = windows.select(
        "owner", "position", _slice_window("words").alias("words"), "hash"
    )
    matches = _bloom_filter_join(doc_windows, index, "hash", "left_semi").join(
        index, "hash"
    )
    has_name_mismatch = F.array_contains(
        F.zip_with("item_names", "words", lambda name, word: name != word), True
    )
    return matches.filter(~has_name_mismatch.eqNullSafe(True))


def _aggregate_matched_spans(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """For each alignment, collect the item ``spans`` of accepted windows and flag whether any is ``altered``."""
    start = F.col("item_position")
    offset = F.col("position") - F.col("item_position")
    span = F.struct(
        start.alias("first"), (start + F.size("item_words") - 1).alias("last")
    )
    slot_pairs = F.filter(
        F.arrays_zip("item_slots", "words"), lambda pair: pair["item_slots"].isNotNull()
    )
    alignments = matches.groupBy("owner", "item", "item_size", offset).agg(
        F.collect_set(span).alias("matched"),
        F.collect_set(F.when(F.col("words") == F.col("item_words"), span)).alias(
            "verbatim"
        ),
        F.array_distinct(F.flatten(F.collect_set(slot_pairs))).alias("pairs"),
    )
    num_distinct = F.least(
        *(F.size(F.array_distinct(f"pairs.{side}")) for side in ("item_slots", "words"))
    )
    is_consistent = num_distinct >= config.min_consistency * F.size("pairs")
    spans = F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim"))
    is_altered = F.size(spans) > F.size("verbatim")
    return alignments.select(
        "owner", "item", "item_size", spans.alias("spans"), is_altered.alias("altered")
    )


def _aggregate_leaks(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Collect the ``leaks`` array for each contaminated document."""
    item_size = F.col("item_size")
    token_positions = F.transform(
        "spans", lambda span: F.sequence(span["first"], span["last"])
    )
    covered_tokens = alignments.withColumn(
        "token", F.explode(F.array_distinct(F.flatten(token_positions)))
    )
    items = covered_tokens.groupBy("owner", "item", "item_size").agg(
        F.size(F.collect_set("token")).alias("tokens"),
        F.bool_or("altered").alias("altered"),
    )
    coverage = F.col("tokens") / item_size
    leaked_items = items.filter(
        (F.col("tokens") >= config.min_tokens) | (coverage >= config.min_coverage)
    )
    leak = F.struct(
        F.col("item.doc_id").alias("item_id"),
        "tokens",
        coverage.alias("coverage"),
        "altered",
    )
    return leaked_items.groupBy("owner").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``, which is null if there are none."""
    leaks = _aggregate_leaks(
        _aggregate_matched_spans(_match_windows(docs, benchmark, config), config),
        config,
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("owner"))
    # Materialize the leaks so the planner has size statistics and can avoid shuffling the documents.
    return keyed_docs.join(store(leaks, "leaks"), "owner", "left")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found anywhere in the text.

    Each leak has the ``item_id``, the number of matched ``tokens``, their fraction of the item as ``coverage``, and
    whether values were ``altered``. Leaks are sorted by item.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null or empty texts and items never
    match, and duplicate items count once. Existing ``contaminated`` and ``leaks`` columns are replaced. An empty
    benchmark flags nothing, and empty input returns no rows.
    """
    return _with_leaks(docs.drop("contaminated", "leaks"), benchmark, config).select(
        "row.*",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array().cast(_LEAKS_SCHEMA)).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the input columns."""
    return (
        _with_leaks(docs, benchmark, config)
        .filter(F.col("leaks").isNull())
        .select("row.*")
    )
