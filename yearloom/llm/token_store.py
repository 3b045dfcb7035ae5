"""Store token IDs as raw binary shards, with a minimal perfect hash index for lookup by document ID.

A store is a directory with this layout:

=================  ==========================================================================
``tokens-*.bin``   raw little-endian 16- or 32-bit token IDs, ordered by ascending ``doc_id``
``index-*.mph``    a partition's perfect hash, then one :data:`INDEX_ENTRY_DTYPE` per key
``catalog/``       Parquet table with every document's location, for scans
``manifest.json``  the token dtype and the ordered file lists; written last
=================  ==========================================================================

Each task attempt writes its own file, and the manifest lists only files from attempts that Spark
committed. A lost executor can therefore leave an orphaned file but cannot corrupt the store. Files
are opened with ``pyarrow.fs``, which supports local and mounted disks, HDFS, S3, GCS and Azure.

A null or empty text is stored as just the end token, and texts are never truncated. Rows with a
duplicate ``doc_id`` are all stored, ordered by text hash, and the index points to the first. Rows
with a null ``doc_id`` sort first and are not indexed; :func:`read_all_tokens` still returns every
row. An empty table produces a store with no shards. Other columns are never read.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearloom.frames import has_rows
from yearloom.llm import tables
from yearloom.llm.encoding import Encoder, read_tokenizer, get_vocab_size
from yearloom.llm.perfect_hash import PerfectHash, hash_with_seed
from yearloom.llm.words import counts_to_offsets, slice_by_size, iter_text_chunks
from yearloom.operators.skew import salted_left_join
from yearloom.session import get_shuffle_partitions
from yearloom.sources import storage

# Offsets and lengths are in tokens. The fingerprint has a false-positive rate of 1 in 2**64.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

_CATALOG_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_tokens bigint"
)
_LOCATION_COLUMNS = "shard", "offset", "n_tokens"
_MAX_CACHED_INDEX_PARTS = 16


class TokenStore:
    """Token store reader. Key lookups need no Spark session, so a training loop can use it."""

    def __init__(self, uri: str) -> None:
        self.address = uri
        with _opened(uri, "manifest.json") as file:
            manifest = json.loads(file.read())
        self.dtype = np.dtype(manifest["dtype"])
        self.shard_files: list[str] = [shard["file"] for shard in manifest["shards"]]
        self.shard_starts = counts_to_offsets(
            np.array([shard["tokens"] for shard in manifest["shards"]])
        )
        self.index_files: list[str | None] = manifest["index"]
        self._parts: dict[int, tuple[PerfectHash, np.ndarray]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if it is not found.

        Needs one index partition and one shard read, regardless of the store's size.
        """
        partition_id = zlib.crc32(str(doc_id).encode()) % len(self.index_files)
        _, entries = self.locate(partition_id, np.array([doc_id], np.int64))
        return self.ids_at(entries) if len(entries) else None

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition, along with their index entries."""
        if self.index_files[partition_id] is None:
            return keys[:0], np.zeros(0, INDEX_ENTRY_DTYPE)
        if partition_id not in self._parts:
            if len(self._parts) == _MAX_CACHED_INDEX_PARTS:
                del self._parts[next(iter(self._parts))]
            with _opened(self.address, self.index_files[partition_id]) as file:
                data = file.read()
            perfect_hash = PerfectHash.from_bytes(data)
            table = np.frombuffer(
                data,
                INDEX_ENTRY_DTYPE,
                offset=len(data) - len(perfect_hash) * INDEX_ENTRY_DTYPE.itemsize,
            )
            self._parts[partition_id] = perfect_hash, table
        perfect_hash, table = self._parts[partition_id]
        entries = table[perfect_hash.numbers(keys)]
        is_found = entries["fingerprint"] == hash_with_seed(keys, 0)
        return keys[is_found], entries[is_found]

    def ids_at(self, locations: np.ndarray | pa.RecordBatch) -> np.ndarray:
        """Read and concatenate the token IDs at each ``shard, offset, n_tokens`` location.

        Contiguous ranges are coalesced into a single read.
        """
        shards, offsets, counts = (
            np.asarray(locations[name]) for name in _LOCATION_COLUMNS
        )
        ends = offsets + counts
        breaks = (
            np.flatnonzero((shards[1:] != shards[:-1]) | (offsets[1:] != ends[:-1])) + 1
        )
        read_ranges = zip(
            shards[np.r_[0, breaks]],
            offsets[np.r_[0, breaks]],
            ends[np.r_[breaks - 1, -1]],
        )
        itemsize, chunks = self.dtype.itemsize, []
        for shard_id, shard_ranges in itertools.groupby(
            read_ranges, key=lambda read_range: read_range[0]
        ):
            with _opened(self.address, self.shard_files[shard_id]) as file:
                chunks += [
                    file.read_at(itemsize * (end - start), itemsize * start)
                    for _, start, end in shard_ranges
                ]
        token_ids = np.frombuffer(b"".join(chunks), self.dtype)
        if len(token_ids) != counts.sum():
            raise OSError(f"a shard in {self.address} is shorter than its index says")
        return token_ids

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id, shard, file, offset, n_tokens`` for every stored row."""
        return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.address}/catalog")


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_file: str | None = None,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize ``docs`` (``doc_id, text``) into a new store, appending ``end_id`` to each document.

    Each index partition is one file, built by one task, covering about ``keys_per_part`` documents.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    if storage.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    uri = storage.to_qualified_uri(spark, output_dir)
    max_token_id = max(get_vocab_size(Tokenizer.from_str(tokenizer_json)) - 1, end_id)
    dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    catalog_dir = storage.join(uri, "catalog")
    _write_shards(docs, uri, tokenizer_json, end_id, dtype).write.parquet(catalog_dir)
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(catalog_dir)
    aggregates = F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    shards = sorted(catalog.groupBy("shard", "file").agg(*aggregates).collect())
    # An empty range partition has no file, but keeps a placeholder entry in the list.
    shard_entries = [{"file": None, "documents": 0, "tokens": 0}] * (
        shards[-1].shard + 1 if shards else 0
    )
    for shard, file, num_documents, num_tokens in shards:
        shard_entries[shard] = {
            "file": file,
            "documents": num_documents,
            "tokens": num_tokens,
        }

    num_partitions = max(
        math.ceil(sum(shard.documents for shard in shards) / keys_per_part), 1
    )
    index_files = dict(_write_index(catalog, uri, num_partitions).collect())
    manifest = {
        "dtype": dtype.str,
        "end_id": end_id,
        "shards": shard_entries,
        "index": [
            index_files.get(partition_id) for partition_id in range(num_partitions)
        ],
    }
    with _open_output_stream(uri, "manifest.json") as file:
        file.write(json.dumps(manifest, indent=1).encode())
    return TokenStore(uri)


def read_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up each distinct ``doc_id`` of ``keys`` in the index and read its tokens from the shards.

    Returns ``doc_id``, ``start`` (the global token offset in the store), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Null and unknown keys are dropped.
    """
    return _fetch_tokens(store, _lookup_locations(store, keys))


def read_all_tokens(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Read every stored row, with the same schema as :func:`read_tokens`.

    Rows are located through the index. Only unindexed rows, whose ``doc_id`` is null or duplicates
    an earlier row's, fall back to the locations recorded in the catalog.
    """
    catalog = store.catalog(spark)
    location = F.struct(*_LOCATION_COLUMNS)
    locations = _lookup_locations(store, catalog)
    key_stats = catalog.groupBy("doc_id").agg(
        F.count("*").alias("holders"), F.min(location).alias("first")
    )
    if has_rows(key_stats.filter(F.isnull("doc_id") | (F.col("holders") > 1))):
        with_stats = salted_left_join(catalog, key_stats, ["doc_id"], _LOCATION_COLUMNS)
        locations = locations.union(
            with_stats.filter(~location.eqNullSafe(F.col("first"))).select(
                locations.columns
            )
        )
    return _fetch_tokens(store, locations)


def _lookup_locations(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its location for each distinct key found in the index."""
    get_store = tables.cache_per_worker(keys.sparkSession, TokenStore, store.address)

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            partition_ids = batch["part"].to_numpy()
            for partition_id in np.unique(partition_ids).tolist():
                found_ids, entries = get_store().locate(
                    partition_id, doc_ids[partition_ids == partition_id]
                )
                locations = {
                    name: entries[name].astype(np.int64) for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch({"doc_id": found_ids, **locations})

    distinct_keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    partitioned = distinct_keys.withColumn(
        "part", _index_partition_id(len(store.index_files))
    )
    partitioned = partitioned.repartitionByRange("part", "doc_id").sortWithinPartitions(
        "part"
    )
    return partitioned.mapInArrow(
        lookup_batches,
        ", ".join(f"{name} bigint" for name in ("doc_id", *_LOCATION_COLUMNS)),
    )


def _fetch_tokens(store: TokenStore, locations: DataFrame) -> DataFrame:
    """Read the token IDs at the given locations, in storage order."""
    spark = locations.sparkSession
    get_store = tables.cache_per_worker(spark, TokenStore, store.address)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["n_tokens"].to_numpy()):
                chunk = batch[row_slice]
                shards, offsets, counts = (
                    chunk[name].to_numpy() for name in _LOCATION_COLUMNS
                )
                byte_offsets = pa.py_buffer(
                    (4 * counts_to_offsets(counts)).astype(np.int32)
                )
                token_ids = pa.py_buffer(get_store().ids_at(chunk).astype("<u4"))
                columns = {
                    "doc_id": chunk["doc_id"],
                    "start": get_store().shard_starts[shards] + offsets,
                    "n_tokens": counts,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk), [None, byte_offsets, token_ids]
                    ),
                }
                yield pa.record_batch(columns)

    # Location rows are small but expand to many tokens, so Spark must not size tasks by input bytes.
    num_partitions = max(len(store.shard_files), get_shuffle_partitions(spark))
    locations = locations.repartitionByRange(
        num_partitions, *_LOCATION_COLUMNS
    ).sortWithinPartitions(*_LOCATION_COLUMNS)
    return locations.mapInArrow(
        fetch_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shards(
    docs: DataFrame, uri: str, tokenizer_json: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return the catalog. Evaluating it writes one shard per ``doc_id`` range as a side effect."""
    get_encoder = tables.cache_per_worker(docs.sparkSession, Encoder, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches)
        task_context = TaskContext.get()
        if (first_chunk := next(chunks, None)) is None:
            return
        filename = f"tokens-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.bin"
        tokens_written = 0
        with _open_output_stream(uri, filename) as file:
            for chunk in itertools.chain([first_chunk], chunks):
                token_ids, counts = get_encoder().encode(chunk["text"])
                file.write(
                    np.insert(token_ids.astype(dtype), np.cumsum(counts), end_id)
                )
                offsets = tokens_written + counts_to_offsets(counts + 1)
                tokens_written = offsets[-1]
                columns = {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), task_context.partitionId(), np.int32),
                    "file": pa.repeat(filename, len(chunk)),
                    "offset": offsets[:-1],
                    "n_tokens": counts + 1,
                }
                yield pa.record_batch(columns)

    sort_keys = "doc_id", "text_hash"
    sorted_docs = (
        tables.select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.mapInArrow(write_shard, _CATALOG_SCHEMA)


def _write_index(catalog: DataFrame, uri: str, num_partitions: int) -> DataFrame:
    """Return ``part, file`` rows. Evaluating them writes the index partitions as a side effect."""

    def write_partition(partition: pa.Table) -> pa.Table:
        keys = partition["doc_id"].to_numpy()
        partition_id = partition["part"][0].as_py()
        perfect_hash = PerfectHash.of(keys)
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        positions = perfect_hash.numbers(keys)
        entries["fingerprint"][positions] = hash_with_seed(keys, 0)
        for field in _LOCATION_COLUMNS:
            entries[field][positions] = partition[field].to_numpy()
        filename = f"index-{partition_id:06d}-{TaskContext.get().taskAttemptId()}.mph"
        with _open_output_stream(uri, filename) as file:
            file.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"part": [partition_id], "file": [filename]})

    first_location = F.min(F.struct(*_LOCATION_COLUMNS)).alias("place")
    deduplicated = catalog.dropna(subset="doc_id").groupBy("doc_id").agg(first_location)
    index_rows = deduplicated.select(
        "doc_id", "place.*", _index_partition_id(num_partitions).alias("part")
    )
    return index_rows.groupBy("part").applyInArrow(
        write_partition, "part bigint, file string"
    )


def _index_partition_id(num_partitions: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_partitions


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path.

    Hadoop uses the ``s3a`` scheme for S3 and does not percent-encode URIs, so both are normalized.
    """
    if uri.startswith("/"):
        return FileSystem.from_uri(uri)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _opened(uri: str, filename: str) -> pa.NativeFile:
    filesystem, directory = _resolve_filesystem(uri)
    return filesystem.open_input_file(f"{directory}/{filename}")


def _open_output_stream(uri: str, filename: str) -> pa.NativeFile:
    filesystem, directory = _resolve_filesystem(uri)
    return filesystem.open_output_stream(f"{directory}/{filename}")
