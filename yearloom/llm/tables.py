"""Join, filter and row numbering helpers that scale to large tables and tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.operators.skew import salted_left_join
from yearloom.sources.storage import materialize

Built = TypeVar("Built")

BROADCAST_BYTES = 16 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bloom filters take between 1 MB and 32 MB, and derive three probes from one hash.
_FILTER_BITS = 1 << 23, 1 << 28
_FILTER_SHIFTS = 0, 18, 36

# Maximum number of 16-byte rows in a Bloom filter that is broadcast as a table.
_FILTER_WORDS = 1 << 20

# Only the most frequent keys are salted; any other key has too small a share of the rows to need it.
_ROWS_OF_HOT_KEY = 10_000
_MOST_HOT_KEYS = 100_000


def configure_small_batches(rows: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    A batch of Spark's default size is buffered several times outside the executor's heap.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "2m")
    return rows


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``text_hash``, which distinguishes rows that share an id."""
    text = F.col("text").cast("string")
    text_hash = F.xxhash64(text).alias("text_hash")
    return configure_small_batches(docs).select(
        F.col("doc_id").cast("bigint"), text, text_hash
    )


def document_key(text_hash: Column | None = None) -> Column:
    """Build the join key ``key``, a struct of id and text hash. Unlike a bare id, it is null-safe."""
    text_hash = (
        F.xxhash64(F.col("text").cast("string")) if text_hash is None else text_hash
    )
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within :data:`BROADCAST_BYTES`."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(table.columns)
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join on possibly skewed keys: broadcast ``table`` if it is small, otherwise salt the join."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_left_join(rows, table, keys, salt_by)


def join_one_to_many(
    one_side: DataFrame, many_side: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join the wide, uniquely keyed ``one_side`` rows to the narrow ``many_side`` rows that reference them.

    Only hot keys are salted, so the other wide rows are shuffled once. Materialize ``many_side`` first.
    """
    hot_key_counts = (
        many_side.groupBy(key).count().filter(F.col("count") > _ROWS_OF_HOT_KEY)
    )
    if not has_rows(hot_key_counts):
        return many_side.join(one_side, key)
    hot_keys = F.broadcast(
        hot_key_counts.orderBy(F.desc("count"), key).limit(_MOST_HOT_KEYS).select(key)
    )
    salted = salted_left_join(
        many_side.join(hot_keys, key, "left_semi"), one_side, [key], [salt_by]
    )
    return (
        many_side.join(hot_keys, key, "left_anti")
        .join(one_side, key)
        .unionByName(salted)
    )


def drop_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows whose :func:`document_key` is in ``keys``, preserving all columns.

    No text is shuffled if the keys are small enough to broadcast. Otherwise a bounded-size Bloom
    filter lets definite non-matches (about 90% for ten million keys) skip the shuffle, and only the
    remaining rows are anti-joined. The keys are materialized so that AQE can split skewed partitions.
    """
    rows = docs.select(document_key(), row_struct())
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), "key", "left_anti").select("row.*")
    keys = materialize(keys.distinct())
    non_matches, candidates = _split_by_bloom_filter(rows, keys)
    return non_matches.union(candidates.join(keys, "key", "left_anti")).select("row.*")


def select_one_document_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each :func:`document_key` in ``keys`` that has a match.

    Non-matching texts are dropped before the shuffle, as in :func:`drop_documents_by_key`, and rows
    are deduplicated by key on the map side. Materialize ``keys`` first.
    """
    rows = docs.select(document_key(), row_struct())
    if fits_broadcast(keys):
        matched = rows.join(F.broadcast(keys), "key", "left_semi").dropDuplicates(
            ["key"]
        )
    else:
        _, candidates = _split_by_bloom_filter(rows, keys)
        # Unlike a semi join, an inner join is not pushed down below the deduplication.
        matched = candidates.dropDuplicates(["key"]).join(keys.distinct(), "key")
    return matched.select("row.*")


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` is definitely not in ``keys`` and those where it may be."""
    # Each key sets three bits of the same 64-bit word, so a single equi-join fetches them all.
    key_hash = F.xxhash64("key")
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, _FILTER_WORDS).alias("word")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    )
    probed = rows.select("*", word_index).join(bloom_filter, "word", "left")
    might_match = F.zeroifnull("bits").bitwiseAND(mask) == mask
    return probed.filter(~might_match).select(rows.columns), probed.filter(
        might_match
    ).select(rows.columns)


def sample_by_hash(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` distinct rows with the lowest hashes, so duplicates do not bias the sample.

    A plain top-k would make every task send ``size`` rows to a single partition. Instead, the
    distinct count is estimated first, and the scan is filtered to about twice the sample size.
    """
    row_hash = F.xxhash64(F.lit(seed), *rows.columns)
    fraction = (2 * size + 200) / max(
        rows.agg(F.approx_count_distinct(row_hash)).first()[0], 1
    )
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def with_row_numbers(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    scratch: str | None = None,
) -> DataFrame:
    """Number rows from 0 in ``order_by`` order, restarting for each group of ``within``.

    The ``within`` columns must be non-null and low-cardinality. Each task numbers one range partition;
    only the partition sizes are brought together to compute the offsets.
    """
    partitioned = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    numbered = materialize(partitioned.withColumns(id_columns), scratch)
    sizes = numbered.groupBy(*within, "_range").agg(
        F.count("*").alias("n"), F.min(name).alias("low")
    )
    running_total = F.sum("n").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = sizes.select(
        *within, "_range", (running_total - F.col("n") - F.col("low")).alias("_shift")
    )
    joined = numbered.join(F.broadcast(offsets), [*within, "_range"])
    return joined.select(*rows.columns, (F.col(name) + F.col("_shift")).alias(name))


def build_bloom_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter over a column of 64-bit hashes, and return a function that probes it.

    The function runs in tasks and returns the indexes of possible matches, with no false negatives.
    The filter's size is bounded, so false positives increase for huge columns; follow it with a join.
    """
    min_bits, max_bits = _FILTER_BITS
    mask = min(max(1 << (64 * hashes.count()).bit_length(), min_bits), max_bits) - 1
    probes = (
        F.shiftrightunsigned("hash", shift).bitwiseAND(mask) for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        hashes.toDF("hash")
        .select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros((mask + 1) // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_filter = hashes.sparkSession.sparkContext.broadcast(words.view(np.uint8))

    def find_candidates(query_hashes: np.ndarray) -> np.ndarray:
        query_hashes, indexes = query_hashes.view(np.int64), np.arange(
            len(query_hashes)
        )
        for shift in _FILTER_SHIFTS:
            bit = (query_hashes >> shift) & mask
            is_set = (
                (broadcast_filter.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
            ).view(bool)
            query_hashes = query_hashes[is_set]
            indexes = indexes[is_set]
        return indexes

    return find_candidates


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *data: Any
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that computes ``build(*data)`` once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build
