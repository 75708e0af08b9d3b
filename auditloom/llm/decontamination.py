"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

A window is a span of a document with the same word count as a benchmark item. Windows and items get
a 64-bit SimHash of their weighted word shingles. Fingerprints are split into blocks: if two are
within Hamming distance `radius`, at least one block differs in at most ``radius // blocks`` bits.
Items are indexed under all such variants of their blocks, so equi-joins find every pair within the
radius (Norouzi, Punjani and Fleet, CVPR 2012). Candidate pairs are then verified by the weighted
Jaccard similarity of their shingles.

Windows start at every word and cover every item length. A window is pruned before fingerprinting if
the shingles it shares with the benchmark weigh too little to reach the threshold with any item.
This pruning introduces no false negatives.

Words are lowercased runs of letters and digits. Shingles are weighted by inverse item frequency, so
a template shared across items contributes little. An item shorter than a shingle is treated as one
shingle, and a document shorter than the item as one padded window. Texts without words match
nothing. Each row is evaluated on its own text, even if its id is null or duplicated, and empty
inputs produce no matches.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.llm.corpus import (
    attach,
    is_broadcastable,
    select_texts_with_hash,
    stored,
    exclude_documents,
)
from auditloom.operators.relational import lookup_join

_FINGERPRINT_BITS = 64

# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
FULL_WEIGHT = 1000

# Fixed Bloom filter size in 64-bit words, used when the benchmark is too large to broadcast.
_BLOOM_FILTER_SLOTS = 2**20

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item.

    The similarity must reach `threshold` and the Hamming distance must not exceed `radius`. The
    defaults match every verbatim copy, and about 99.9% of windows with a similarity of just 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    blocks: int = 5


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the most similar window per document and matching row of `items` (item_id, text).

    Returns `doc_id`, `item_id`, `similarity`, `distance` (Hamming distance), `start` (the window's
    zero-based word offset; the earliest if tied), `n_words` and `passage` (the window's words).
    """
    return _find_best_windows(docs, items, config).select("doc.doc_id", "*").drop("doc")


def build_contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `similarity` and `item_id` for each row.

    `similarity` and `item_id` describe the best match, with ties broken by the lowest item id.
    Uncontaminated rows have similarity 0 and a null `item_id`.
    """
    matches_by_doc = _find_best_windows(docs, items, config).groupBy("doc")
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
    )
    doc_keys = select_texts_with_hash(docs).select(_doc_join_key())
    report = attach(doc_keys, stored(summary), ["doc"], "left").fillna(
        0, ["n_items", "similarity"]
    )
    return report.selectExpr(
        "doc.doc_id", "n_items > 0 AS contaminated", "n_items", "similarity", "item_id"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that contain any of the benchmark `items`."""
    return exclude_documents(
        docs, _find_best_windows(docs, items, config).select("doc.*")
    )


def _find_best_windows(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = select_texts_with_hash(docs)
    tokenized_items = items.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    items = stored(
        tokenized_items.select("item_id", F.array_join("words", " ").alias("passage"))
    )

    weights = _compute_shingle_weights(items, config)
    item_shingles = stored(_build_weighted_shingles(items, weights, config))
    item_fingerprints = stored(_fingerprints(item_shingles))
    starts = _find_candidate_starts(texts, item_shingles, item_fingerprints, config)
    windows = stored(_extract_windows(texts, starts))
    window_fingerprints = _fingerprints(
        _build_weighted_shingles(windows, weights, config)
    )

    candidate_pairs = _find_pairs_within_radius(
        window_fingerprints, item_fingerprints, config
    )
    matches = stored(_verify_pairs(candidate_pairs, item_shingles, config))
    matched_windows = attach(
        attach(windows, matches, ["passage"]), items.toDF("item_id", "item"), ["item"]
    )
    window_struct = F.struct("similarity", "distance", "start", "n_words", "passage")
    best_window = F.min_by(
        window_struct, F.struct(-F.col("similarity"), "start", "passage")
    ).alias("best")
    return (
        matched_windows.groupBy("doc", "item_id")
        .agg(best_window)
        .select("doc", "item_id", "best.*")
    )


def _doc_join_key() -> Column:
    """Build a document's join key as a struct, so that null ids match each other."""
    return F.struct("doc_id", "content").alias("doc")


def _words() -> Column:
    return F.array_remove(
        F.split(F.lower(F.col("text").cast("string")), _SEPARATOR_PATTERN), ""
    )


def _explode_shingles(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each `passage` into one row per distinct `shingle`, with the passage's `n_words`."""
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return passages.withColumn("words", F.split("passage", " ")).select(
        *passages.columns,
        F.size("words").alias("n_words"),
        F.explode(F.array_distinct(shingles)).alias("shingle"),
    )


def _compute_shingle_weights(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each benchmark `shingle` with its inverse item frequency as `weight`."""
    passages = items.select("passage").distinct()
    n_passages = max(passages.count(), 1)
    shingle_counts = _explode_shingles(passages, config).groupBy("shingle").count()
    idf = F.log1p(n_passages / F.col("count")) / math.log1p(n_passages)
    weight = F.round(FULL_WEIGHT * idf).cast("bigint")
    return stored(shingle_counts.select("shingle", weight.alias("weight")))


def _build_weighted_shingles(
    df: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return weighted shingles per passage, deduplicating first so repeats are processed once."""
    shingles = _explode_shingles(df.select("passage").distinct(), config)
    return attach(shingles, weights, ["shingle"], "left").fillna(
        {"weight": FULL_WEIGHT}
    )


def _fingerprints(shingles: DataFrame) -> DataFrame:
    """Compute each passage's `total` weight and `simhash`, a weighted majority vote per bit."""
    vote_exprs = (
        f"sum(weight * (shiftright(hash, {bit}) & 1)) AS bit_{bit}"
        for bit in range(_FINGERPRINT_BITS)
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * bit_{bit} > total), {bit})"
        for bit in range(_FINGERPRINT_BITS)
    )
    by_passage = shingles.withColumn("hash", F.xxhash64("shingle")).groupBy(
        "passage", "n_words"
    )
    return by_passage.agg(
        F.sum("weight").alias("total"), *map(F.expr, vote_exprs)
    ).select(
        "passage", "n_words", "total", F.expr(" | ".join(bit_exprs)).alias("simhash")
    )


def _find_candidate_starts(
    texts: DataFrame,
    item_shingles: DataFrame,
    item_fingerprints: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Return `content`, `start` and `n_words` for every window that could reach the threshold.

    The shingles a window shares with a matching item weigh at least `threshold` times the item's
    total. Its overlap with all items of that length is therefore at least `threshold` times their
    minimum total. Hits from duplicate texts are deduplicated, so no window partition holds more
    hits than a single text produces.
    """
    min_overlap = F.floor(F.min("total") * config.threshold).alias("needed")
    join_key = F.xxhash64(F.split("shingle", " ")).alias("key")
    known_shingles = item_shingles.select(join_key, "n_words", "weight")
    min_overlap_by_length = item_fingerprints.groupBy("n_words").agg(min_overlap)
    known_shingles = stored(
        lookup_join(known_shingles.distinct(), min_overlap_by_length, ["n_words"])
    )

    width = F.least("n_words", F.lit(config.shingle_words))
    widths = [row[0] for row in known_shingles.select(width).distinct().collect()]
    shingles = (
        texts.select("content", _words().alias("words"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select(
            "content",
            "at",
            F.expr("xxhash64(slice(words, at + 1, width))").alias("key"),
        )
    )
    hits = (
        _join_known_shingles(shingles, known_shingles)
        .distinct()
        .withColumn("span", F.col("n_words") - width + 1)
    )

    # A hit adds its weight to every window whose start is in the range [at - span + 1, at].
    weight_deltas = hits.selectExpr(
        "content",
        "n_words",
        "needed",
        "stack(2, greatest(at - span + 1, 0), weight, at + 1, -weight) AS (start, change)",
    )
    window_spec = Window.partitionBy("content", "n_words").orderBy("start")
    running_totals = weight_deltas.withColumns(
        {
            "level": F.sum("change").over(window_spec),
            "until": F.lead("start").over(window_spec),
        }
    )
    return running_totals.filter(
        "level >= greatest(needed, 1) AND until > start"
    ).selectExpr("content", "n_words", "explode(sequence(start, until - 1)) AS start")


def _join_known_shingles(shingles: DataFrame, known_shingles: DataFrame) -> DataFrame:
    """Join on `key`. If a shuffle is needed, a Bloom filter first drops most unknown shingles."""
    if is_broadcastable(known_shingles):
        return shingles.join(F.broadcast(known_shingles), "key")
    slot = F.pmod("key", F.lit(_BLOOM_FILTER_SLOTS)).alias("slot")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (46, 52, 58)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = known_shingles.groupBy(slot).agg(F.bit_or(mask).alias("set_bits"))
    probed = shingles.select("*", slot).join(F.broadcast(bloom_filter), "slot")
    candidates = probed.filter(mask.bitwiseAND(F.col("set_bits")) == mask).select(
        *shingles.columns
    )
    return lookup_join(candidates, known_shingles, ["key"])


def _extract_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Return `doc`, `start` and `passage` for windows that fit in or fully cover their document."""
    span_list = F.collect_list(F.struct("start", "n_words")).alias("wanted")
    spans_by_content = stored(starts.groupBy("content").agg(span_list))
    tokenized_docs = attach(texts, spans_by_content, ["content"]).select(
        _doc_join_key(), "wanted", _words().alias("words")
    )
    passage_expr = "array_join(slice(words, start + 1, n_words), ' ')"
    return (
        tokenized_docs.select("doc", "words", F.inline("wanted"))
        .filter("start + n_words <= size(words) OR start = 0")
        .selectExpr(
            "doc",
            "start",
            f"{passage_expr} || repeat(' _', n_words - size(words)) AS passage",
        )
    )


def _find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each equal-length (`passage`, `item`) pair within the Hamming radius exactly once."""
    boundaries = [
        _FINGERPRINT_BITS * block // config.blocks for block in range(config.blocks + 1)
    ]
    blocks = [range(low, high) for low, high in pairwise(boundaries)]
    masks = [F.lit(_to_bitmask(block)).cast("bigint") for block in blocks]
    block_radius = config.radius // config.blocks

    def explode_blocks(fingerprints: DataFrame) -> DataFrame:
        parts = F.array(*(F.col("simhash").bitwiseAND(mask) for mask in masks))
        return fingerprints.select("*", F.posexplode(parts).alias("block", "part"))

    flip_masks = F.array(*(_bit_flip_masks(block, block_radius) for block in blocks))
    variants = explode_blocks(items).withColumn(
        "flip", F.explode(flip_masks[F.col("block")])
    )
    index = variants.selectExpr(
        "n_words", "block", "part ^ flip AS part", "simhash AS item_simhash"
    ).distinct()
    candidates = attach(
        explode_blocks(windows), stored(index), ["n_words", "block", "part"]
    )

    diff_bits = F.col("simhash").bitwiseXOR(F.col("item_simhash"))
    block_matches = F.array(
        *(F.bit_count(diff_bits.bitwiseAND(mask)) <= block_radius for mask in masks)
    )
    unique_candidates = candidates.filter(
        F.array_position(block_matches, True) == F.col("block") + 1
    )
    with_distance = unique_candidates.withColumn("distance", F.bit_count(diff_bits))
    within_radius = with_distance.filter(F.col("distance") <= config.radius)
    item_lookup = items.selectExpr(
        "n_words", "simhash AS item_simhash", "passage AS item", "total AS item_total"
    )
    return attach(within_radius, item_lookup, ["n_words", "item_simhash"]).selectExpr(
        "passage", "item", "distance", "total + item_total AS totals"
    )


def _bit_flip_masks(block: range, max_flips: int) -> Column:
    """Return an array of all XOR masks that flip at most `max_flips` bits of a block."""
    bit_combinations = (
        bits
        for n_flips in range(max_flips + 1)
        for bits in combinations(block, n_flips)
    )
    return F.expr(
        f"array({', '.join(f'{_to_bitmask(bits)}L' for bits in bit_combinations)})"
    )


def _to_bitmask(bits) -> int:
    """Return the signed 64-bit integer with exactly the given bits set."""
    value = reduce(operator.or_, (1 << bit for bit in bits), 0)
    return (
        value - 2**_FINGERPRINT_BITS if value >= 2 ** (_FINGERPRINT_BITS - 1) else value
    )


def _verify_pairs(
    pairs: DataFrame, item_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Keep pairs whose weighted Jaccard similarity on the shingle text reaches the threshold."""
    shingle_lookup = item_shingles.selectExpr("passage AS item", "shingle", "weight")
    shared_shingles = attach(
        _explode_shingles(pairs, config), shingle_lookup, ["item", "shingle"]
    )
    overlaps = shared_shingles.groupBy(*pairs.columns, "n_words").agg(
        F.sum("weight").alias("shared")
    )
    scored = overlaps.withColumn("similarity", F.expr("shared / (totals - shared)"))
    return scored.filter(F.col("similarity") >= config.threshold).drop(
        "totals", "shared"
    )
