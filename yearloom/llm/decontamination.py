"""Benchmark decontamination using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, and each window is represented as a set
of shingles with their offsets. A passage that contains enough of these shingles must contain one of
the window's rarest few, its *prefix*. Only prefix shingles are therefore joined to the corpus, which
keeps common phrases out of the join. Candidates that pass the length and position filters are then
verified word by word. Only the few words of context around a match are ever shuffled.

ASCII letters are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters.
Null and empty texts have no words, in both documents and benchmark. Texts are never truncated. Every
row gets its own result, including duplicate rows and rows with null or duplicate ids. Duplicate
items count once, and an item with a null id counts as contamination but is not listed. An empty
benchmark flags nothing, and an empty corpus produces an empty result. Other columns are never read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions.once import add_columns_once
from yearloom.llm import tables
from yearloom.llm.words import (
    ALPHANUMERIC,
    TextBuffer,
    TokenizedWords,
    to_list_array,
    concat_ranges,
    iter_text_chunks,
)
from yearloom.operators.skew import salted_left_join
from yearloom.sources.storage import materialize, scratch_folder

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PROBE_SCHEMA = (
    "struct<token: bigint, position: bigint, before: bigint, context: array<string>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id, text``) in ``docs_df`` (``doc_id, text``).

    An item shorter than ``window_words`` forms a single window. A window matches a document passage
    of the same length if at least the fraction ``containment`` of its shingles appear at the same
    offsets; 1 requires an exact match.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match),
    ``spans`` (the merged matches, as zero-based word offsets ``start`` and exclusive ``end``) and
    ``item_ids`` (sorted strings).
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and containment must be in (0, 1]"
        )
    docs_df = tables.select_id_and_text(docs_df)
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        windows_df = materialize(_build_windows(benchmark, window_words), scratch_dir)
        shingles_df = materialize(
            _build_shingles(windows_df, shingle_words, containment), scratch_dir
        )
        # For each shingle size, the maximum number of words a window can extend beyond a shingle.
        max_offsets = dict(shingles_df.groupBy("size").agg(F.max("offset")).collect())
        frequencies_df = _count_corpus_shingles(docs_df, shingles_df, list(max_offsets))
        prefixes_df = materialize(
            _select_prefix_shingles(shingles_df, frequencies_df), scratch_dir
        )
        probed_df = materialize(
            _probe_documents(docs_df, prefixes_df, max_offsets), scratch_dir
        )
        matches_df = materialize(_verify_matches(probed_df, prefixes_df), scratch_dir)

        matched_items_df = tables.skew_safe_left_join(
            matches_df, windows_df, ["phrase"], ["row", "start"]
        )
        item_ids_df = matched_items_df.groupBy("row").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        )
        report_df = probed_df.join(
            _merge_spans(matches_df).join(item_ids_df, "row"), "row", "left"
        ).select(
            "doc_id",
            "text_hash",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        return materialize(report_df)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, keeping all columns."""
    contaminated_df = find_contamination(docs_df, benchmark, **options).filter(
        F.col("n_hit") > 0
    )
    return tables.drop_documents_by_key(
        docs_df, contaminated_df.select(tables.document_key(F.col("text_hash")))
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id, phrase`` for each window of each item, with words joined by spaces."""
    text = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words")
    items_df = benchmark.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items_df.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _build_shingles(
    windows_df: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the overlap required for a match."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedWords.of(TextBuffer.of(chunk["text"]), ALPHANUMERIC)
            sizes = np.minimum(words.counts, shingle_words)
            for size in np.unique(sizes).tolist():
                starts, hashes = words.grams(size)
                window_indices = words.text_of(starts)
                columns = {
                    "phrase": chunk["text"].take(window_indices),
                    "length": words.counts[window_indices],
                    "size": sizes[window_indices],
                    "offset": starts - words.bounds[window_indices],
                    "token": hashes.view(np.int64),
                }
                yield pa.record_batch(columns).filter(sizes[window_indices] == size)

    schema = "phrase string, length bigint, size bigint, offset bigint, token bigint"
    shingles_df = (
        windows_df.select(F.col("phrase").alias("text"))
        .distinct()
        .mapInArrow(extract_shingles, schema)
    )
    return shingles_df.withColumn(
        "needed", F.ceil(_shingle_count() * containment - 1e-9)
    )


def _shingle_count() -> Column:
    return F.col("length") - F.col("size") + 1


def _count_corpus_shingles(
    docs_df: DataFrame, shingles_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count occurrences of the benchmark's shingles in the corpus, as ``token, frequency``."""
    might_contain = tables.build_bloom_filter(shingles_df.select("token"))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedWords.of(
                TextBuffer.of(chunk["text"], lower=True), ALPHANUMERIC
            )
            for size in sizes:
                hashes = words.grams(size)[1].view(np.int64)
                unique_hashes, counts = np.unique(
                    hashes[might_contain(hashes)], return_counts=True
                )
                yield pa.record_batch({"token": unique_hashes, "frequency": counts})

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_shingles, "token bigint, frequency bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select each window's prefix (its rarest shingles), dropping those absent from the corpus."""
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.zeroifnull("frequency"), "token", "offset"
    )
    joined_df = salted_left_join(shingles_df, frequencies_df, ["token"], ["phrase"])
    ranked_df = joined_df.withColumn("rank", F.row_number().over(rarity_window))
    in_prefix = F.col("rank") <= _shingle_count() - F.col("needed") + 1
    return ranked_df.filter(in_prefix & F.col("frequency").isNotNull()).select(
        shingles_df.columns
    )


def _probe_documents(
    docs_df: DataFrame, prefixes_df: DataFrame, max_offsets: Mapping[int, int]
) -> DataFrame:
    """Return each document's word count and the positions where it may contain a prefix shingle.

    Each probe holds the shingle's ``position`` and its context words, of which ``before`` precede it.
    """
    might_contain = tables.build_bloom_filter(prefixes_df.select("token"))

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = TextBuffer.of(chunk["text"], lower=True)
            words = TokenizedWords.of(texts, ALPHANUMERIC)
            hits = [np.zeros((3, 0), np.int64)]
            for size, max_offset in max_offsets.items():
                starts, hashes = words.grams(size)
                hit_indices = might_contain(hashes)
                hits.append(
                    [
                        starts[hit_indices],
                        hashes[hit_indices].view(np.int64),
                        np.full(len(hit_indices), max_offset),
                    ]
                )
            hits = np.concatenate(hits, axis=1)
            positions, hit_hashes, max_offset = np.ascontiguousarray(
                hits[:, np.argsort(hits[0])]
            )
            doc_indices = words.text_of(positions)
            context_starts = np.maximum(
                positions - max_offset, words.bounds[doc_indices]
            )
            context_ends = np.minimum(
                positions + max_offset + max(max_offsets, default=0),
                words.bounds[doc_indices + 1],
            )
            word_indices = concat_ranges(context_starts, context_ends - context_starts)
            context = to_list_array(
                context_ends - context_starts,
                texts.strings(words.starts[word_indices], words.ends[word_indices]),
            )
            probes = pa.StructArray.from_arrays(
                [
                    hit_hashes,
                    positions - words.bounds[doc_indices],
                    positions - context_starts,
                    context,
                ],
                ["token", "position", "before", "context"],
            )
            probes = to_list_array(
                np.bincount(doc_indices, minlength=len(texts)), probes
            )
            output_batch = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield output_batch.append_column("probes", probes)

    schema = f"doc_id bigint, text_hash bigint, n_words bigint, probes array<{_PROBE_SCHEMA}>"
    return docs_df.mapInArrow(probe_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _verify_matches(probed_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Verify candidates and return ``row, phrase, start, end`` for each window match."""
    probes_df = probed_df.select("row", "n_words", F.inline("probes"))
    pairs_df = tables.skew_safe_left_join(
        probes_df, prefixes_df, ["token"], ["row", "position"]
    )
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    length_filter = F.col("n_words") >= length
    position_filter = (start >= 0) & (start + length <= F.col("n_words"))
    candidates_df = add_columns_once(
        pairs_df.filter(length_filter & position_filter),
        passage=F.slice("context", F.col("before") - F.col("offset") + 1, length),
        window=F.split("phrase", " "),
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), _shingle_count()),
        lambda i: F.slice("passage", i, F.col("size"))
        == F.slice("window", i, F.col("size")),
    )
    verified_df = candidates_df.filter(F.size(matching_positions) >= F.col("needed"))
    return verified_df.select(
        "row", "phrase", start.alias("start"), (start + length).alias("end")
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches, returning ``row, n_hit, spans``."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs_df = flagged_df.withColumn("run", F.count_if("opens").over(doc_window))
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    merged_df = runs_df.groupBy("row", "run").agg(*span_bounds)
    return merged_df.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
