"""Quality filtering with two fixed rules and an isolation forest over heuristic text statistics.

The forest is trained on good documents, so it also rejects low-quality text that no rule covers.
The anomaly threshold is calibrated on labelled rows. No text is ever shuffled.

A word is a run of characters other than ASCII whitespace. Null and empty texts have no words and
fail the fixed rules. Texts are never truncated. Each row is scored on its text alone, so duplicate
rows and rows with null or equal ids each get their own result. Empty input produces empty output,
and other columns are never read.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.llm.forest import IsolationForest
from yearloom.llm.tables import sample_by_hash, select_id_and_text
from yearloom.llm.words import (
    TextBuffer,
    TokenizedWords,
    build_byte_class_table,
    mix64,
    iter_text_slices,
)
from yearloom.sources.storage import materialize, scratch_folder

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Fallback anomaly threshold, used when there are too few labels to calibrate one.
DEFAULT_THRESHOLD = 0.75

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_stutters",
)

_MIN_TRAINING_ROWS = 16
_SCORE_BINS = 1000

# Ratios that differ by only a word or two in a minimum-length text are effectively equal.
_RESOLUTION = 2 / MIN_WORDS

# Code points are counted by their UTF-8 leading byte. All non-ASCII characters count as letters.
_WORD_CHARACTER = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_LETTER = build_byte_class_table(rb"[A-Za-z\xC0-\xFF]")
_CAPITAL = build_byte_class_table(rb"[A-Z]")
_SYMBOL = build_byte_class_table(rb"[#*$%&|<>]")
_LINE_FEED = build_byte_class_table(rb"\n")


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def verdicts(self, statistics: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Compute ``base_failed``, ``kept`` and ``anomaly`` from :data:`STATISTIC_COLUMNS` arrays."""
        failed = _fails_fixed_rules(statistics)
        scores = self.forest.scores(_compute_ratio_features(statistics))
        passed = ~failed & (scores < self.threshold)
        return {"base_failed": failed, "kept": passed, "anomaly": scores}


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for every row.

    ==================  ======================================================================
    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters in ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a trigram that occurs more than once
    ``n_lines``         non-blank lines
    ``n_letters``       ASCII letters and all non-ASCII characters
    ``n_capitals``      A to Z
    ``n_stutters``      words equal to the previous word
    ==================  ======================================================================
    """

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_compute_batch_statistics(batch["text"])}
            )

    texts = select_id_and_text(docs).drop("text_hash")
    return texts.mapInArrow(
        measure_batches,
        ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTIC_COLUMNS)),
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 100,
    rows_per_tree: int = 256,
    false_reject_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train the forest on good documents and calibrate its threshold on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Nulls are ignored, and
    conflicting labels resolve to the minimum. At most ``num_trees * rows_per_tree`` rows, sampled by
    hash, are collected for training. The threshold minimizes misclassification cost, with rejected
    good documents weighted by ``false_reject_cost``. Duplicates count once in both steps.

    With fewer than 16 good labels, the forest is trained on all documents that pass the fixed rules;
    with fewer than 16 of those, it rejects nothing. Unless both classes have labels, the threshold
    falls back to :data:`DEFAULT_THRESHOLD`. Each of these cases emits a warning.
    """
    passing = statistics.filter(~_fails_fixed_rules(statistics))
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    labelled = passing.join(
        doc_labels.filter(F.col("good").isNotNull()), "doc_id"
    ).drop("doc_id")

    def sample_features(df: DataFrame) -> np.ndarray:
        sampled = sample_by_hash(
            df.select(*STATISTIC_COLUMNS), num_trees * rows_per_tree, seed
        )
        features = _compute_ratio_features(_to_numpy_columns(sampled.toArrow()))
        return features if len(features) >= _MIN_TRAINING_ROWS else features[:0]

    with scratch_folder(statistics.sparkSession) as scratch:
        labelled = materialize(labelled.distinct(), scratch)
        good_features = sample_features(labelled.filter("good"))
        train_features = (
            good_features if len(good_features) else sample_features(passing)
        )
        forest = IsolationForest.grow(
            train_features, num_trees, rows_per_tree, seed, _RESOLUTION
        )
        threshold = (
            _calibrate_threshold(forest, labelled, false_reject_cost)
            if len(good_features)
            else None
        )
    if threshold is None:
        fallback = (
            "the default threshold holds"
            if forest.trees
            else "only the fixed rules apply"
        )
        warnings.warn(f"too few labelled documents: {fallback}", stacklevel=2)
    return QualityModel(forest, DEFAULT_THRESHOLD if threshold is None else threshold)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``kept`` and the ``anomaly`` score."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                input_columns | model.verdicts(_to_numpy_columns(batch))
            )

    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in statistics.dtypes)
    schema = f"{input_schema}, base_failed boolean, kept boolean, anomaly double"
    return statistics.mapInArrow(score_batches, schema)


def passes_quality_filter(text: Column, model: QualityModel) -> Column:
    """Return a predicate for texts that the model accepts. Also works on streaming DataFrames."""

    @F.arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        return pa.array(model.verdicts(_compute_batch_statistics(texts))["kept"])

    return passes_filter(text.cast("string"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the documents and return those that it accepts, with all their columns.

    Recomputing the statistics is cheaper than shuffling the texts to join them with their scores.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        model = fit_quality_model(
            materialize(compute_rule_statistics(docs), scratch), labels
        )
    return docs.filter(passes_quality_filter(F.col("text"), model))


def _fails_fixed_rules(
    counts: DataFrame | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    num_words = counts["n_words"]
    num_repeated = counts["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _calibrate_threshold(
    forest: IsolationForest, labelled: DataFrame, false_reject_cost: float
) -> float | None:
    """Return the median of the minimum-cost thresholds, using a histogram of all labelled scores."""
    scored = score_quality(labelled, QualityModel(forest, DEFAULT_THRESHOLD))
    histogram = scored.groupBy("good", F.floor(F.col("anomaly") * _SCORE_BINS)).count()
    counts = np.zeros((2, _SCORE_BINS + 2))
    for is_good, score_bin, count in histogram.collect():
        counts[int(is_good), score_bin + 1] = count
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    if bad_accepted[-1] == 0:
        return None
    cost = bad_accepted + false_reject_cost * (good_accepted[-1] - good_accepted)
    min_cost_bins = np.flatnonzero(cost == cost.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / _SCORE_BINS)


def _to_numpy_columns(batch: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy() for name in STATISTIC_COLUMNS}


def _compute_ratio_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Compute the forest's features as ratios, so that length alone never makes an outlier."""
    ratios = (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_letters", "word_chars"),
        ("n_capitals", "n_letters"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_stutters", "n_words"),
    )
    return np.column_stack(
        [
            counts[numerator] / counts[denominator].clip(1)
            for numerator, denominator in ratios
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    chunks = [
        _compute_chunk_statistics(TextBuffer.of(texts[row_slice]))
        for row_slice in iter_text_slices(texts)
    ]
    return {
        name: np.concatenate([chunk[name] for chunk in chunks])
        for name in STATISTIC_COLUMNS
    }


def _compute_chunk_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = TokenizedWords.of(texts)
    # Salt the hashes per text so that identical lines and words in different texts do not match.
    salts = mix64(np.arange(len(texts), dtype=np.uint64))

    def count_per_text(word_indexes: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of(word_indexes), minlength=len(texts))

    line_ends = np.flatnonzero(texts.flags(_LINE_FEED))
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    first_words = np.searchsorted(words.starts, line_starts)
    has_words = np.diff(first_words, append=len(words.starts)) > 0
    first_words = first_words[has_words]
    line_hashes = (
        texts.hashes(line_starts[has_words], line_ends[has_words])
        + salts[words.text_of(first_words)]
    )
    distinct_lines = first_words[np.unique(line_hashes, return_index=True)[1]]

    trigram_starts, trigram_hashes = words.grams(3)
    repeat_starts = trigram_starts[
        _is_duplicated(trigram_hashes + np.repeat(salts, words.gram_counts(3)))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True

    salted_words = words.hashes + np.repeat(salts, words.counts)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(_WORD_CHARACTER),
        "n_symbols": texts.count(_SYMBOL),
        "n_dup_lines": count_per_text(first_words) - count_per_text(distinct_lines),
        "n_repeat_words": count_per_text(np.flatnonzero(is_repeated)),
        "n_lines": count_per_text(first_words),
        "n_letters": texts.count(_LETTER),
        "n_capitals": texts.count(_CAPITAL),
        "n_stutters": count_per_text(
            np.flatnonzero(salted_words[1:] == salted_words[:-1])
        ),
    }


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    if len(duplicates) == 0:
        return np.zeros(len(values), bool)
    return duplicates.take(np.searchsorted(duplicates, values), mode="clip") == values
