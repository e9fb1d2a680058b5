"""Benchmark contamination detection, including variants with different numbers, names or units.

Documents and benchmark items are normalised to templates, in which those values become typed
placeholders. Template windows are joined by hash to find candidate matches. For each candidate, the
item's full template is compared with the document's, and the placeholder values, or *slots*, must
have been substituted consistently. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.frames import materialize
from staysift.llm.documents import (
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
)
from staysift.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    with_bloom_filter_flag,
)

# Scripts written without spaces between words, plus the kana long vowel marks. Each of their
# letters is a separate token.
UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\x{30FC}\x{FF70}"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
TOKEN = (
    r"[a-zA-Z[[\p{L}\p{M}]&&[^" + UNSPACED_SCRIPTS + r"]]]++"
    r"|[0-9]++(?:[.,][0-9]++)*+"
    r"|\p{L}\p{M}*+"
)
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed and money. Spelled-out units may take a plural "s".
UNIT_SYMBOLS = (
    "mm cm km ft foot feet inch inches mg kg lb lbs oz ml mph kph usd eur".split()
)
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram
    kilogram ounce pound ton liter litre gallon second minute hour day week month year cent dollar
    euro degree percent
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]

# Words that are capitalised because they start a sentence, not because they are names.
SENTENCE_STARTERS = """
    an and are as at but by calculate does each find for from he her his how if in is it of on she
    that the then there they this to was we what when where which who why with you
""".split()

# Minimum number of non-placeholder words for a template segment to be selective. Without it, every
# sequence of numbers in the corpus would match every one in the benchmark.
MIN_FIXED_WORDS = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per document ``key`` and benchmark ``item_id`` whose ``text`` it leaks.

    An item is aligned with a document wherever they share a seed (see :func:`_seed_hashes`). The
    alignment consists of all runs of at least ``window`` tokens in which their templates match,
    regardless of how many tokens are slots. It counts in full if every value in the item has a
    single replacement throughout, distinct names stay distinct, and it has ``MIN_FIXED_WORDS``
    non-placeholder words, or one if it spans the item. Otherwise only its verbatim runs count. An
    item is leaked if the counted runs cover ``min_tokens`` of its tokens, or all of a shorter item.
    Each row reports ``matched_tokens``, their fraction of the item as ``coverage``, and
    ``changed_slots``.

    Punctuation and whitespace are ignored, and lower-cased or upper-cased copies are detected too.
    Items with fewer than ``shortest_item`` tokens, including null ones, never match because they
    would occur by chance. In scripts without spaces, such as Chinese, Japanese and Thai, every
    letter is a token. Items with identical text are reported under their smallest id.
    """
    if not 1 <= shortest_item <= window <= min_tokens:
        raise InvalidSettingsError(
            "decontamination needs 1 <= shortest_item <= window <= min_tokens"
        )
    item_windows = materialize(
        _item_windows(benchmark, window, shortest_item, min_tokens)
    )
    candidates = _align_items(
        docs, benchmark, _match_windows(docs, item_windows, window)
    )

    min_run_length = F.least("item_tokens", F.lit(window))
    template_matches = _filter_matching_runs(
        "overlay",
        lambda pair: (pair.slot == pair.found) | (pair.old == pair.new),
        min_run_length,
    )
    exact_matches = _filter_matching_runs(
        "overlay", lambda pair: pair.old == pair.new, min_run_length
    )
    alignments = candidates.withColumns(
        {"pairs": template_matches, "quoted": exact_matches}
    )

    n_fixed = F.size(F.filter("pairs", lambda pair: ~_is_placeholder(pair.slot)))
    min_fixed = F.when(F.size("pairs") == F.col("item_tokens"), 1).otherwise(
        MIN_FIXED_WORDS
    )
    is_variant = (n_fixed >= min_fixed) & _is_consistent_substitution(F.col("pairs"))
    valid_pairs = F.when(is_variant, F.col("pairs")).otherwise(F.col("quoted"))
    changed_pairs = F.filter("pairs", lambda pair: pair.old != pair.new)
    matched_tokens = F.col("matched_tokens")
    return (
        alignments.withColumn("pairs", valid_pairs)
        .groupBy("key", "item", "item_tokens")
        .agg(
            _count_distinct_positions(F.col("pairs")).alias("matched_tokens"),
            _count_distinct_positions(changed_pairs).alias("changed_slots"),
        )
        .where(matched_tokens >= F.least("item_tokens", F.lit(min_tokens)))
        .select(
            "key",
            "item.item_id",
            matched_tokens,
            (matched_tokens / F.col("item_tokens")).alias("coverage"),
            "changed_slots",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add ``contaminated``, the number of leaked items ``n_items``, and the longest leak.

    That leak has the columns of :func:`find_leaks`, which receives ``settings``. Ties are broken by
    the smallest item id, and clean documents get nulls. Null and empty texts are clean, as is every
    document if the benchmark is empty. Each row gets one result, even with a null or duplicate id.
    """
    leak = F.struct("item_id", "matched_tokens", "coverage", "changed_slots")
    longest_leak = F.min(F.struct(-F.col("matched_tokens"), leak.alias("leak"))).leak
    leaks_by_doc = find_leaks(docs, benchmark, **settings).groupBy("key")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), longest_leak.alias("longest")
    )
    flagged = join_results(docs, summary.select("key", "n_items", "longest.*"))
    n_items = F.coalesce("n_items", F.lit(0))
    return flagged.withColumns({"n_items": n_items, "contaminated": n_items > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys = (
        find_leaks(docs, benchmark, **settings)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    return keyed_docs.join(
        broadcast_if_small(materialize(contaminated_keys)), join_key, "left_anti"
    ).drop(join_key)


def _match_windows(docs: DataFrame, item_windows: DataFrame, window: int) -> DataFrame:
    """Join document windows to benchmark item windows on their hash."""
    spans = sorted(item_windows.agg(F.collect_set("span")).first()[0]) or [window]

    position = F.col("position")
    templates = _with_templates(docs.select(document_key().alias("key"), "text"))
    seeds = (
        _seed_hashes(
            position,
            width,
            [F.lit(span) for span in spans if min(span, window) == width],
        )
        for width in sorted({min(span, window) for span in spans})
    )
    doc_windows = templates.select(
        "*", F.posexplode_outer("hashes").alias("position", "head")
    )
    doc_windows = doc_windows.select(
        "key", position, F.explode(F.concat(*seeds)).alias("window")
    )
    return _prefiltered_join(doc_windows, item_windows, "window")


def _align_items(
    docs: DataFrame, benchmark: DataFrame, matches: DataFrame
) -> DataFrame:
    """Build the token alignment ``overlay`` for each matched document, item and offset.

    It covers the whole item, pairing its word (``old``) and template token (``slot``) with the
    document's word (``new``) and template token (``found``). Only matched documents are
    tokenised again.
    """
    candidate = F.struct(
        "item", "item_tokens", (F.col("position") - F.col("at")).alias("offset")
    )
    candidates = materialize(
        matches.groupBy("key").agg(F.collect_set(candidate).alias("places"))
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidate_docs = _with_templates(_prefiltered_join(keyed_docs, candidates, "key"))

    # An item may extend past either end of the document.
    n_skipped = F.greatest(-F.col("offset"), F.lit(0))
    start = F.col("offset") + n_skipped + 1
    length = F.col("item_tokens") - n_skipped
    passages = candidate_docs.select(
        "key", "words", "template", F.inline_outer("places")
    ).select(
        "key",
        "item",
        "item_tokens",
        "offset",
        F.slice("words", start, length).alias("new"),
        F.slice("template", start, length).alias("found"),
    )
    items = materialize(_with_templates(_deduplicate_items(benchmark)).drop("hashes"))
    alignment = F.arrays_zip(
        F.sequence(n_skipped, n_skipped + F.size("new") - 1).alias("at"),
        F.slice("template", n_skipped + 1, F.size("new")).alias("slot"),
        F.slice("words", n_skipped + 1, F.size("new")).alias("old"),
        "new",
        "found",
    )
    joined = passages.join(broadcast_if_small(items), "item")
    return joined.select("key", "item", "item_tokens", alignment.alias("overlay"))


def _prefiltered_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to the materialized ``lookup``, using a broadcast if possible.

    Otherwise, prefilter ``df`` with a Bloom filter so that only likely matches are shuffled.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), join_key)
    candidates = (
        with_bloom_filter_flag(df, lookup, join_key, "likely")
        .where("likely")
        .drop("likely")
    )
    return candidates.join(lookup, join_key)


def _with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``words``, their ``template`` and its ``hashes``."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(SENTENCE_STARTERS)
        )
        unit_or_number = F.when(word.isin(UNITS), UNIT).otherwise(NUMBER)
        return (
            F.when(token < "A", NUMBER)
            .when(word.isin(*NUMBER_WORDS, *UNITS), unit_or_number)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        df.withColumn("tokens", F.regexp_extract_all(text_or_empty(), F.lit(TOKEN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .withColumn("hashes", F.transform("template", lambda token: F.xxhash64(token)))
        .drop("text", "tokens")
    )


def _seed_hashes(start: Column, width: int, spans: Iterable[Column]) -> Column:
    """Return the join keys for a window of ``width`` tokens, normally just its template hash.

    If the window has too few fixed words, return the hash of its literal words plus a template hash
    for each of the ``spans`` from the same start. Windows that run past the end match no item.
    """
    hashes = [F.get("hashes", start + i) for i in range(width)]
    slot_hashes = [F.xxhash64(F.lit(slot)) for slot in (NUMBER, NAME, UNIT)]
    n_slots = sum(token.isin(slot_hashes).cast("int") for token in hashes)
    literal_hash = F.xxhash64(F.lit(width), F.slice("words", start + 1, width))
    span_hashes = (
        F.xxhash64(span, F.slice("hashes", start + 1, span)) for span in spans
    )
    has_too_many_slots = n_slots > width - MIN_FIXED_WORDS
    template_seed = F.array(F.xxhash64(F.lit(width), *hashes))
    return F.when(has_too_many_slots, F.array(literal_hash, *span_hashes)).otherwise(
        template_seed
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the benchmark by ``text`` and give each row a non-null ``item`` key."""
    unique_items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    item_key = F.struct("item_id", F.xxhash64("text").alias("digest"))
    return unique_items.select(item_key.alias("item"), "text")


def _item_windows(
    benchmark: DataFrame, window: int, shortest_item: int, min_tokens: int = 13
) -> DataFrame:
    """Return the seeds of every item, both as written and lower-cased (no name placeholders).

    A window with few fixed words is widened to the minimum leak length, so that every span of that
    length has a template seed unless it consists entirely of slots.
    """
    both_cases = F.explode(F.array("text", F.lower("text")))
    case_variants = _deduplicate_items(benchmark).select(
        "item", both_cases.alias("text")
    )
    length, position = F.size("words"), F.col("at")
    width = F.least(length, F.lit(window))
    span = F.least(length, F.lit(min_tokens))
    seed_hashes = reduce(
        lambda acc, n: F.when(width == n, _seed_hashes(position, n, [span])).otherwise(
            acc
        ),
        range(shortest_item, window),
        _seed_hashes(position, window, [span]),
    )
    starts = F.when(length >= shortest_item, F.sequence(F.lit(0), length - width))
    windows = (
        _with_templates(case_variants)
        .withColumn("at", F.explode_outer(starts))
        .where(position.isNotNull())
    )
    seeds = windows.select("*", F.posexplode(seed_hashes).alias("number", "window"))
    is_widened = F.col("number") > 0
    has_fixed_word = ~F.forall(F.slice("template", position + 1, span), _is_placeholder)
    valid_seeds = seeds.where(
        ~is_widened | ((position + span <= length) & has_fixed_word)
    )
    return valid_seeds.select(
        "window",
        "item",
        length.alias("item_tokens"),
        position,
        F.when(is_widened, span).otherwise(width).alias("span"),
    ).distinct()


def _filter_matching_runs(
    pairs_col: str, predicate: Callable[[Column], Column], min_length: Column
) -> Column:
    """Keep only runs of at least ``min_length`` consecutive pairs that satisfy ``predicate``."""
    mismatches = F.array_compact(
        F.transform(pairs_col, lambda pair, i: F.when(~predicate(pair), i + 1))
    )

    def slice_run(prev_mismatch: Column, next_mismatch: Column) -> Column:
        length = next_mismatch - prev_mismatch - 1
        return F.slice(
            pairs_col,
            prev_mismatch + 1,
            F.when(length >= min_length, length).otherwise(0),
        )

    run_ends = F.array_append(mismatches, F.size(pairs_col) + 1)
    return F.flatten(F.zip_with(F.array_prepend(mismatches, 0), run_ends, slice_run))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _is_consistent_substitution(pairs: Column) -> Column:
    """Check that each old slot value maps to one new value and distinct names stay distinct."""

    def count_distinct(structs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(F.arrays_zip(*(structs[field] for field in fields)))
        )

    slots = F.filter(pairs, lambda pair: _is_placeholder(pair.slot))
    names = F.filter(pairs, lambda pair: pair.slot == NAME)
    has_single_replacement = count_distinct(slots, "old") == count_distinct(
        slots, "old", "new"
    )
    return has_single_replacement & (
        count_distinct(names, "old") == count_distinct(names, "new")
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_distinct_positions(pairs: Column) -> Column:
    """Count the distinct item positions covered by a group's pairs, as an aggregate."""
    return F.size(_collect_distinct_elements(pairs["at"]))
