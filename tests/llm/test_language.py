"""Test language identification on held-out texts, using synthetic languages with different letters."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents_df, prose
from tests.support import read_table
from yearloom.llm.language import TrainingConfig, fit_language_model, identify_languages
from yearloom.llm.queries import predicted_languages

LETTERS = {"north": "aeinorstl", "south": "aeinorskm", "east": "абвгдежзи"}

# Three synthetic languages that share an alphabet. The last is the first plus one extra syllable.
SYLLABLES = {
    "hill": "ta re si no la",
    "dale": "ot il an es or",
    "moor": "ta re si no la " * 5 + "en",
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"north": 900, "south": 60, "east": 10}
    seeds = [
        (seed, lang) for lang, count in doc_counts.items() for seed in range(count)
    ]
    rows = [(None, prose(seed, 60, LETTERS[lang]), lang) for seed, lang in seeds]
    rows += [
        (0, prose(0), None),
        (1, None, "north"),
        (2, "123", "digits"),
        *rows[-1:] * 500,
    ]
    return fit_language_model(
        make_documents_df(spark, rows), TrainingConfig(sample_rows=200)
    )


def collect_predictions(spark, model, texts):
    return sorted(identify_languages(documents(spark, texts), model).collect())


def generate_language_text(seed, num_words, lang):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    true_langs = list(LETTERS) * 30
    texts = [prose(5000 + i, 25, LETTERS[lang]) for i, lang in enumerate(true_langs)]
    predictions = collect_predictions(spark, model, texts)
    assert [row.lang_pred for row in predictions] == true_langs
    assert min(row.score for row in predictions) > 0.9 and not any(
        row.rejected for row in predictions
    )


def test_rejects_unknown_language_and_scores_ambiguous_word_lower(spark, model):
    unknown, ambiguous, unambiguous = collect_predictions(
        spark, model, [prose(1, 40, "αβγδεζ"), "a", prose(7777)]
    )
    assert unknown.rejected and unknown.lang_pred in LETTERS
    assert ambiguous.score < unambiguous.score


def test_rejects_unseen_language_with_same_alphabet(spark):
    train_langs = ["hill", "dale"] * 300
    rows = [
        (i, generate_language_text(i, 100, lang), lang)
        for i, lang in enumerate(train_langs)
    ]
    model = fit_language_model(
        make_documents_df(spark, rows), TrainingConfig(sample_rows=100)
    )
    true_langs = list(SYLLABLES) * 30
    texts = [
        generate_language_text(5000 + i, 100, lang) for i, lang in enumerate(true_langs)
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [row.rejected for row in predictions] == [
        lang == "moor" for lang in true_langs
    ]


def test_thresholds_are_calibrated_by_length_on_full_out_of_sample_texts(spark):
    def generate_mixed_text(seed, num_words):
        return f"{generate_language_text(seed, num_words, 'hill')} {prose(seed, num_words // 4, 'αβγδεζηθικλμ')}"

    # Only three long texts end in foreign words, and no sampled passage contains those words.
    rows = [(i, generate_language_text(i, 100, "hill"), "hill") for i in range(600)]
    rows += [(600 + i, generate_mixed_text(i, 4000), "hill") for i in range(3)]
    model = fit_language_model(
        make_documents_df(spark, rows), TrainingConfig(sample_rows=20)
    )
    short_pred, long_pred = collect_predictions(
        spark, model, [generate_mixed_text(5000, 80), generate_mixed_text(5001, 4000)]
    )
    assert short_pred.rejected and not long_pred.rejected


def test_accepts_rare_language_and_thresholds_ignore_duplicates(spark):
    rows = [(i, generate_language_text(i, 50, "hill"), "hill") for i in range(4000)]
    rows += [(i, prose(i, 60, LETTERS["east"]), "east") for i in range(10)]
    model, model_with_duplicates = (
        fit_language_model(
            make_documents_df(spark, train_rows), TrainingConfig(sample_rows=100)
        )
        for train_rows in (rows, rows + rows[-10:] * 50)
    )
    texts = [prose(5000 + i, 60, LETTERS["east"]) for i in range(30)]
    assert not any(row.rejected for row in collect_predictions(spark, model, texts))
    assert np.array_equal(model.max_novelty, model_with_duplicates.max_novelty)


def test_scores_long_text_without_truncation(spark, model):
    text = f"{prose(1, 20_000, LETTERS['north'])} {prose(2, 200_000, LETTERS['south'])}"
    assert collect_predictions(spark, model, [text])[0].lang_pred == "south"


def test_edge_case_texts_are_scored_independently_and_undetermined_without_letters(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "\N{COMBINING ACUTE ACCENT}"]
    predictions = collect_predictions(spark, model, texts + texts[::-1])
    for text, row, duplicate_row in zip(texts, predictions, reversed(predictions)):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            duplicate_row.score, abs=1e-3
        )
    assert collect_predictions(spark, model, []) == []


def test_predicts_undetermined_without_training_data(spark):
    with pytest.warns(UserWarning, match="too few"):
        untrained_model = fit_language_model(documents(spark, []))
    assert tuple(collect_predictions(spark, untrained_model, ["word"])[0]) == (
        0,
        "und",
        0.0,
        True,
    )


def test_accuracy_on_held_out_split_of_sample_corpus(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")
    }
    predictions = predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
