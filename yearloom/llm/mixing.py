"""Resample sources to target weights using only DataFrame functions.

Each source gets a sampling rate. A document is emitted ``floor(rate)`` times, plus once more if a
hash of its id and text falls below the fractional part of the rate. Sampling is therefore
deterministic across reruns and task retries, and no text is shuffled as long as the rate table is
small enough to broadcast.

A null source is treated as a separate source, and a null text has size 0. Sources with no size or
no weight get rate 0. Texts are never truncated. Duplicate rows all count towards the size and are
sampled identically, whereas different texts with equal or null ids are sampled independently. Empty
input produces empty output. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.llm import tables
from yearloom.sources.storage import materialize, scratch_folder

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``doc_id, source, size`` and the sampling hash ``lot``; size defaults to word count."""
    size = (
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
        if size is None
        else size
    )
    size = F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    return docs.select("doc_id", F.col("source").cast("string"), size, _sampling_hash())


def assign_weights_round_robin(
    sizes: DataFrame, weights: Sequence[float], scratch: str | None = None
) -> DataFrame:
    """Return ``source, weight``, cycling ``weights`` over sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = tables.with_row_numbers(
        sources, "rank", [F.asc_nulls_last("source")], scratch=scratch
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    num_seeds: int = 16,
) -> DataFrame:
    """Build a sampling plan with one row per source: ``source, source_size, weight, target, rate, seed``.

    ``sizes`` comes from :func:`compute_document_sizes` and is read twice, so materialize it first.
    A budget of ``total_share`` times the total size is allocated in proportion to ``weights``
    (``source, weight``; the maximum is used if a source has several). Each source is capped at
    ``max_rate`` times its own size, and the excess is redistributed to the others by weight.

    A few long documents can push a small source's sampled size far from its target, so each source
    tries ``num_seeds`` seeds and uses the one with the smallest error.
    """
    if total_share < 0 or max_rate <= 0 or num_seeds < 1:
        raise ValueError(
            "the share must not be negative, and rate and seeds must be positive"
        )
    with scratch_folder(sizes.sparkSession) as scratch:
        source_sizes = sizes.groupBy(_source_key()).agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").alias("weight")
        )
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        weighted = source_sizes.join(source_weights, "key", "left").withColumn(
            "weight", weight
        )
        sources = materialize(weighted, scratch)

        max_size = F.col("source_size") * float(max_rate)
        target = F.least(
            F.col("weight") * _solve_size_per_weight(sources, total_share, max_size),
            max_size,
        )
        rate = F.least(
            F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_rate))
        )
        rates = sources.withColumns({"target": target, "rate": rate})

        seeds = range(seed * num_seeds, (seed + 1) * num_seeds)
        plan = rates.join(_select_best_seeds(sizes, rates, seeds), "key")
        return materialize(plan.select("key.source", "*").drop("key"))


def with_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each :func:`compute_document_sizes` row as struct ``row``, with its plan and ``copies``."""
    return _apply_mix_plan(sizes, F.col("lot"), plan)


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample the documents according to the plan, dropping sources that are not in it."""
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return (
        _apply_mix_plan(docs, _sampling_hash(), plan)
        .select("row", exploded_copies)
        .select("row.*")
    )


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", F.col("text").cast("string")).alias("lot")


def _apply_mix_plan(df: DataFrame, sampling_hash: Column, plan: DataFrame) -> DataFrame:
    keyed = df.select(_source_key(), sampling_hash, tables.row_struct())
    joined = tables.skew_safe_left_join(
        keyed, plan.withColumn("key", _source_key()), ["key"], ["lot"]
    )
    return joined.select(
        "row", *plan.columns, _copy_count(F.col("seed")).alias("copies")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _copy_count(seed: Column) -> Column:
    rate = F.zeroifnull("rate")
    uniform = F.shiftrightunsigned(F.xxhash64(seed.cast("bigint"), "lot"), 11) / float(
        2**53
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("bigint")


def _solve_size_per_weight(
    sources: DataFrame, total_share: float, max_size: Column
) -> float:
    """Increase the size per unit of weight until no more sources hit ``max_size`` (water-filling)."""
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight > max_size
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        updated = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if updated is None or updated <= size_per_weight * (1 + 1e-12):
            return size_per_weight
        size_per_weight = updated


def _select_best_seeds(sizes: DataFrame, rates: DataFrame, seeds: range) -> DataFrame:
    """Return ``key, seed``: for each source, the seed whose sampled size is closest to the target."""
    joined = tables.skew_safe_left_join(
        sizes.select(_source_key(), "lot", "size"), rates, ["key"], ["lot"]
    )

    def score_seed(seed: int) -> Column:
        error = F.abs(
            F.sum(F.col("size") * _copy_count(F.lit(seed))) - F.round(F.max("target"))
        )
        return F.struct(error.alias("miss"), F.lit(seed).cast("bigint").alias("seed"))

    return joined.groupBy("key").agg(
        F.array_min(F.array(*map(score_seed, seeds)))["seed"].alias("seed")
    )
