"""Shared synthetic data and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Intermediate and output column names used by the operators.
_INTERNAL_COLUMN_NAMES = """row key size shard slot item text_hash digest node count copies rate seed weight
    target kept score draw rank part role_no path host rule n_words lot word bits place _salt a.b""".split()


def prose(seed: int, words: int = 120, letters: str = "aeinorstl") -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(token + sep for token, sep in zip(tokens, separators)).rstrip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


LONG_TEXT = prose(0, 250_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "two  words\n",
    "a\N{NO-BREAK SPACE}b \N{NULL} c\N{NULL} c \N{LINE SEPARATOR}",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} 日本語 \N{BUS}",
    "# * $ % & | < > 12,345 it's",
    "same line\n\nsame line\n \nsame line \n \n",
    "la " * 70,
    "x" * 100_000,
    "abcdefgh12345678 12345678abcdefgh abcdefgh1234567",
]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, null-padding short rows and adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return add_conflicting_columns(
        create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.select(
        "*", *(F.lit("given").alias(name) for name in _INTERNAL_COLUMN_NAMES)
    )
