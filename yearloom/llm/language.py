"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained with stochastic gradient descent (SGD) on a bounded sample and then applied to full texts,
in one pass and without a shuffle. A subword is a lowercased character n-gram of length one to four
within a word, with both word boundaries counted as characters. Rejection thresholds are calibrated
on the deduplicated full texts of all labelled rows not used for SGD.

Texts that are null or contain no letters are predicted as ``und`` with score 0, as is every text if
the training set was empty. Texts of any length are processed in full, one block at a time.
Predictions depend only on the text, so duplicate rows and null ids are safe. Ties between languages
go to the first in code point order. Empty input returns an empty result. Other columns are never
read.
"""

from __future__ import annotations

import bisect
import sys
import unicodedata
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.llm import tables
from yearloom.llm.words import counts_to_offsets, iter_text_chunks
from yearloom.sources.storage import materialize, scratch_folder

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BLOCK_CHARS = 1 << 14
_BATCH_ROWS = 32
_CROP_CHARS = 8, 256
_LOGIT_SCALING_CROPS = 2000

# Length band n covers subword counts in [2 ** n, 2 ** (n + 1)); no string exceeds the last band.
_NUM_BANDS = 34
_NUM_BINS = 1000
_MIN_ROWS_PER_BAND = 200
_NOVELTY_QUANTILE = 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size, model hyperparameters and target precision.

    At most ``sample_rows`` labelled rows are collected, balanced across languages. Each contributes
    a passage of at most ``passage_chars`` from a random offset. A fifth of the sample is held out
    from SGD to calibrate the scores. ``precision`` is the target precision of accepted predictions
    in each length band.
    """

    sample_rows: int = 8000
    passage_chars: int = 2000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 3
    fewest_steps: int = 400
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


class SubwordHasher:
    """Hashes subwords into ``2 ** bits`` buckets. Bucket 0 is reserved for "no subword"."""

    def __init__(self, bits: int) -> None:
        self._shift = np.uint32(32 - bits)
        # Lazy lookup from code point to lowercase; 0 marks a word separator, -1 an uncached entry.
        self._folded = np.full(sys.maxunicode + 1, -1, np.int32)

    def blocks(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, their start offsets and the bucket ids for each character block.

        The bucket matrix has one row per subword length and one column per character.
        """
        joined = "".join(f" {text} " for text in texts) + " " * _MAX_SUBWORD_LENGTH
        offsets = counts_to_offsets(np.array([len(text) + 2 for text in texts]))
        for start in range(0, offsets[-1], _BLOCK_CHARS):
            end = min(start + _BLOCK_CHARS, offsets[-1])
            text_indices = np.arange(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            )
            letters = self._letters(joined[start : end + _MAX_SUBWORD_LENGTH])
            yield text_indices, np.maximum(
                offsets[text_indices] - start, 0
            ), self._buckets(letters, end - start)

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        letters = self._folded[code_points]
        if letters.min() < 0:
            for code_point in np.unique(code_points[letters < 0]).tolist():
                is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_word_char else 0
                )
            letters = self._folded[code_points]
        return letters.view(np.uint32)

    def _buckets(self, letters: np.ndarray, num_chars: int) -> np.ndarray:
        first, second, third = (
            letters[offset : offset + num_chars] > 0 for offset in range(3)
        )
        valid_masks = first, first | second, second, second & third
        buckets = np.empty((_MAX_SUBWORD_LENGTH, num_chars), np.intp)
        hashes = np.uint32(0x811C9DC5)
        for offset in range(_MAX_SUBWORD_LENGTH):
            hashes = (hashes ^ letters[offset : offset + num_chars]) * np.uint32(
                0x9E3779B1
            )
            buckets[offset] = np.maximum(hashes >> self._shift, 1) * valid_masks[offset]
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    """Model weights and calibration parameters.

    Averaging discards text length, so the logits are multiplied by ``sharpness`` and by the subword
    count raised to ``length_power``. A prediction is rejected if its score is below ``min_score``,
    or if its novelty (the fraction of subwords not ``seen`` in training) exceeds ``max_novelty``,
    as happens with an unknown language. ``min_score`` has one value per length band, and
    ``max_novelty`` one per predicted language and band; a scalar applies to all of them.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: np.ndarray | float = 0.0
    max_novelty: np.ndarray | float = 1.0


class _Classifier:
    """Wraps a :class:`LanguageModel` with precomputed lookup tables for inference."""

    def __init__(self, *fields: object) -> None:
        self.model = model = LanguageModel(*fields)
        self._subwords = SubwordHasher(len(model.embeddings).bit_length() - 1)
        # Averaging commutes with the linear layer, so sum in whichever space has fewer dimensions.
        project_first = len(model.languages) < len(model.weights)
        vectors = (
            model.embeddings @ model.weights if project_first else model.embeddings
        )
        self._output = np.eye(len(model.languages)) if project_first else model.weights
        self._table = np.column_stack((np.ones_like(model.seen), ~model.seen, vectors))
        self._table[0] = 0
        self._min_score = np.broadcast_to(model.min_score, _NUM_BANDS)
        self._max_novelty = np.broadcast_to(
            model.max_novelty, (len(model.languages), _NUM_BANDS)
        )

    def evidence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subword count, fraction of unseen subwords and raw logits for each text."""
        sums = np.zeros((len(texts), self._table.shape[1]))
        for text_indices, starts, buckets in self._subwords.blocks(texts):
            sums[text_indices] += np.add.reduceat(
                self._table.take(buckets, axis=0).sum(axis=0), starts
            )
        means = sums / sums[:, :1].clip(1)
        return sums[:, 0], means[:, 1], means[:, 2:] @ self._output

    def measures(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the predicted language index, length band, score and novelty for each text."""
        model = self.model
        counts, novelty, logits = self.evidence(texts)
        probs = _softmax(
            logits * model.sharpness * counts[:, None] ** model.length_power
        )
        band = np.log2(counts.clip(1)).astype(np.int64)
        return probs.argmax(axis=1), band, probs.max(axis=1), novelty

    def predictions(self, texts: Sequence[str]) -> dict[str, pa.Array]:
        """Return the prediction columns for :func:`identify_languages`."""
        model = self.model
        scorable = np.array(
            [bool(model.languages) and _has_letter(text) for text in texts]
        )
        label_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        rejected = ~scorable
        if scorable.any():
            predicted, band, confidence, novelty = self.measures(texts)
            label_ids[scorable], score[scorable] = (
                predicted[scorable],
                confidence[scorable],
            )
            rejected |= score < self._min_score[band]
            rejected |= novelty > self._max_novelty[predicted, band]
        labels = np.array([*model.languages, UNDETERMINED], object)
        return {
            "lang_pred": pa.array(labels[label_ids]),
            "score": score,
            "rejected": rejected,
        }


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train and calibrate a model on rows with a non-null ``lang`` and a letter in ``text``."""
    valid_df = _filter_training_rows(labelled_df, config.seed)
    sample = _sample_per_language(valid_df, config)
    texts = sample["passage"].to_pylist()
    languages = sorted(set(sample["lang"].to_pylist()))
    label_to_id = {language: label_id for label_id, language in enumerate(languages)}
    targets = np.array(
        [label_to_id[language] for language in sample["lang"].to_pylist()], np.intp
    )
    # Hold out every fifth row per language, so that each language keeps some training rows.
    held_out = np.zeros(len(texts), bool)
    for label_id in range(len(languages)):
        held_out[np.flatnonzero(targets == label_id)[4::5]] = True

    rng = np.random.default_rng(config.seed)

    def select_examples(mask: np.ndarray) -> tuple[list[str], np.ndarray]:
        return [texts[i] for i in np.flatnonzero(mask)], targets[mask]

    model = _train_sgd(*select_examples(~held_out), tuple(languages), config, rng)
    if held_out.any():
        model = _fit_logit_scale(model, *select_examples(held_out), rng)
    else:
        warnings.warn(
            "too few labelled rows to calibrate the language model", stacklevel=2
        )
    if not languages:
        return model
    train_hashes = valid_df.sparkSession.createDataFrame(
        sample.select(["draw"]).filter(~held_out)
    )
    calibration_df = valid_df.join(F.broadcast(train_hashes), "draw", "left_anti")
    return _calibrate_thresholds(model, calibration_df, config.precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``lang_pred``, its probability ``score``, and ``rejected``."""
    get_classifier = tables.cache_per_worker(
        docs.sparkSession, _Classifier, *astuple(model)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            predictions = get_classifier().predictions(
                chunk["text"].fill_null("").to_pylist()
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    input_df = tables.select_id_and_text(docs).drop("text_hash")
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return input_df.mapInArrow(predict_batches, schema)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_training_rows(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Return ``lang, text`` for rows with a label and a letter, plus the text hash as ``draw``."""
    df = labelled_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11)
    )


def _sample_per_language(df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect ``lang, passage, draw`` for a random sample stratified by language."""
    rank = (F.col("draw") / float(2**53) * F.col("texts")).alias("rank")
    max_offset = F.greatest(F.length("text") - config.passage_chars, F.lit(0))
    start = (F.col("draw") % (max_offset + 1) + 1).cast("int")
    passage = F.substring("text", start, config.passage_chars).alias("passage")

    with scratch_folder(df.sparkSession) as scratch_dir:
        counts = df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
        counts = materialize(counts, scratch_dir)
        quota = _compute_language_quota(counts, config.sample_rows)
        within_quota = tables.skew_safe_left_join(
            df, counts, ["lang"], ["draw"]
        ).filter(rank < quota)
        sampled = within_quota.select(rank, "lang", passage, "draw").distinct()
        return sampled.orderBy(*sampled.columns).limit(config.sample_rows).toArrow()


def _compute_language_quota(counts: DataFrame, sample_size: int) -> int:
    """Return the smallest per-language quota that fills the sample, given the ``texts`` counts."""
    histogram = counts.groupBy(F.least("texts", F.lit(sample_size))).count().collect()

    def count_sampled_rows(quota: int) -> int:
        return sum(
            min(num_texts, quota) * num_languages
            for num_texts, num_languages in histogram
        )

    return bisect.bisect_left(range(sample_size), sample_size, key=count_sampled_rows)


def _sample_crops(
    texts: Sequence[str], indices: np.ndarray, rng: np.random.Generator
) -> list[str]:
    """Return a random substring of each selected text, from a word or two to a paragraph long."""
    lengths = np.exp(rng.uniform(*np.log(_CROP_CHARS), len(indices))).astype(int)
    max_offsets = np.array([len(texts[i]) for i in indices]) - lengths
    starts = rng.integers(np.maximum(max_offsets, 0) + 1)
    return [
        texts[i][start : start + length]
        for i, start, length in zip(indices, starts, lengths)
    ]


def _train_sgd(
    texts: Sequence[str],
    targets: np.ndarray,
    languages: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy on mini-batches of crops, with linear learning rate decay."""
    hasher = SubwordHasher(config.bucket_bits)
    num_buckets = 1 << config.bucket_bits
    embeddings = np.zeros((num_buckets, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    seen = np.zeros(num_buckets, bool)
    if not texts:
        return LanguageModel(languages, embeddings, weights, seen)
    for _, _, buckets in hasher.blocks(texts):
        seen[buckets] = True

    # Sample languages uniformly, so that class imbalance does not penalise rare ones on short texts.
    sample_probs = 1 / (np.bincount(targets)[targets] * len(languages))
    num_steps = max(config.epochs * len(texts) // _BATCH_ROWS, config.fewest_steps)
    for step, indices in enumerate(
        rng.choice(len(texts), (num_steps, _BATCH_ROWS), p=sample_probs)
    ):
        ((_, starts, buckets),) = hasher.blocks(_sample_crops(texts, indices, rng))
        row_indices = np.repeat(
            np.arange(_BATCH_ROWS), np.diff(starts, append=buckets.shape[1])
        )
        active_buckets, col_indices = np.unique(buckets, return_inverse=True)
        flat_indices = (
            row_indices * len(active_buckets) + col_indices.reshape(buckets.shape)
        )[buckets > 0]
        counts = np.bincount(
            flat_indices, minlength=_BATCH_ROWS * len(active_buckets)
        ).reshape(_BATCH_ROWS, -1)
        frequencies = (counts / counts.sum(axis=1, keepdims=True).clip(1)).astype(
            np.float32
        )

        hidden = frequencies @ embeddings[active_buckets]
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_ROWS), targets[indices]] -= 1
        error *= config.learning_rate * (1 - step / num_steps)
        embeddings[active_buckets] -= frequencies.T @ (error @ weights.T)
        weights -= hidden.T @ error / _BATCH_ROWS
    return LanguageModel(languages, embeddings, weights, seen)


def _fit_logit_scale(
    model: LanguageModel,
    texts: Sequence[str],
    targets: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the logit scale on held-out crops, which are short enough to be misclassified."""
    indices = rng.integers(len(texts), size=_LOGIT_SCALING_CROPS)
    counts, _, logits = _Classifier(*astuple(model)).evidence(
        _sample_crops(texts, indices, rng)
    )
    target_index = np.arange(len(indices)), targets[indices]

    def compute_probs(params: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * params[0] * counts[:, None] ** params[1])

    param_grid = [
        (2 ** (scale_step / 2), power_step / 4)
        for scale_step in range(-10, 7)
        for power_step in range(4)
    ]
    best_params = max(
        param_grid,
        key=lambda params: np.log(compute_probs(params)[target_index] + 1e-6).mean(),
    )
    return replace(model, sharpness=best_params[0], length_power=best_params[1])


def _calibrate_thresholds(
    model: LanguageModel, df: DataFrame, precision: float
) -> LanguageModel:
    """Set the score and novelty rejection thresholds from histograms over all full texts in ``df``."""
    language, band, is_score, bin_index, count = _compute_histograms(model, df)
    if not count.any():
        return model
    is_correct = language >= 0

    def count_by_band(mask: np.ndarray) -> np.ndarray:
        counts = np.zeros((_NUM_BANDS, _NUM_BINS + 1), np.int64)
        np.add.at(counts, (band[mask], bin_index[mask]), count[mask])
        return counts

    min_score = _compute_score_thresholds(
        count_by_band(is_score), count_by_band(is_score & is_correct), precision
    )
    max_novelty = np.tile(
        _compute_novelty_thresholds(count_by_band(~is_score & is_correct)),
        (len(model.languages), 1),
    )
    # A low-resource language has more unseen subwords but too few rows to affect the shared
    # threshold, which would then reject all of its texts.
    for label_id in np.unique(language[is_correct]):
        language_thresholds = _compute_novelty_thresholds(
            count_by_band(~is_score & (language == label_id))
        )
        max_novelty[label_id] = np.maximum(max_novelty[label_id], language_thresholds)
    return replace(model, min_score=min_score, max_novelty=max_novelty)


def _compute_histograms(model: LanguageModel, df: DataFrame) -> list[np.ndarray]:
    """Return the arrays ``language, band, is_score, bin_index, count`` for distinct labelled rows.

    Each row is counted twice: in its score bin, rounded down, and in its novelty bin, rounded up.
    ``language`` is the language index if the prediction is correct, and -1 otherwise.
    """
    get_classifier = tables.cache_per_worker(
        df.sparkSession, _Classifier, *astuple(model)
    )
    labels = np.array(model.languages, object)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            predicted, band, score, novelty = get_classifier().measures(
                chunk["text"].to_pylist()
            )
            is_correct = labels[predicted] == chunk["lang"].to_numpy(
                zero_copy_only=False
            )
            columns = [
                chunk["key"],
                np.where(is_correct, predicted, -1),
                band,
                score,
                novelty,
            ]
            yield pa.record_batch(
                columns, ["key", "language", "band", "score", "novelty"]
            )

    keyed = tables.configure_small_batches(df).select(
        F.xxhash64("lang", "draw").alias("key"), "*"
    )
    schema = "key bigint, language bigint, band bigint, score double, novelty double"
    bins = F.array(
        F.floor(F.min("score") * _NUM_BINS), F.ceil(F.max("novelty") * _NUM_BINS)
    )
    grouped = keyed.mapInArrow(score_batches, schema).groupBy("key", "language", "band")
    deduplicated = grouped.agg(bins.alias("levels"))
    exploded = deduplicated.select(
        "language", "band", F.posexplode("levels").alias("at", "level")
    )
    histograms = exploded.groupBy("language", "band", F.col("at") == 0, "level").count()
    return [column.to_numpy() for column in histograms.toArrow().columns]


def _pool_sparse_bands(counts: np.ndarray) -> np.ndarray:
    """Return a mask that pools each band with its nearest neighbours until it has enough rows."""
    sizes = counts.sum(axis=1)
    bands = np.arange(_NUM_BANDS)
    distances = abs(bands[:, None] - bands)
    radii = sum((distances <= radius) @ sizes < _MIN_ROWS_PER_BAND for radius in bands)
    return distances <= radii[:, None]


def _compute_score_thresholds(
    counts: np.ndarray, correct_counts: np.ndarray, precision: float
) -> np.ndarray:
    """Return the lowest score threshold that meets the target precision in each band."""
    pooling_mask = _pool_sparse_bands(counts)
    counts = pooling_mask @ counts[:, ::-1]
    correct_counts = pooling_mask @ correct_counts[:, ::-1]
    meets_precision = (counts > 0) & (
        correct_counts.cumsum(axis=1) >= precision * counts.cumsum(axis=1)
    )
    scores = np.arange(_NUM_BINS, -1, -1) / _NUM_BINS
    return np.where(meets_precision, scores, precision).min(axis=1, initial=precision)


def _compute_novelty_thresholds(counts: np.ndarray) -> np.ndarray:
    """Return the novelty threshold for each band, based on the ``_NOVELTY_QUANTILE`` quantile."""
    cumulative = (_pool_sparse_bands(counts) @ counts).cumsum(axis=1)
    thresholds = (cumulative >= _NOVELTY_QUANTILE * cumulative[:, -1:]).argmax(
        axis=1
    ).clip(1) / _NUM_BINS
    # Sparse bands have too few rows to estimate their own variance, so add three standard errors.
    std_errors = np.sqrt(thresholds * (1 - thresholds) / 2.0 ** np.arange(_NUM_BANDS))
    return thresholds + 3 * std_errors * (counts.sum(axis=1) < _MIN_ROWS_PER_BAND)
