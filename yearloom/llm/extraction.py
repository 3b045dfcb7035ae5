"""Main text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

The CRF is fitted on a bounded sample of labelled pages and then applied to every page in a single
pass, without a shuffle. It labels all blocks of a page jointly, so a two-word paragraph inside an
article is kept while a long one in the comments is dropped.

Null or empty HTML produces empty text, as does a page with no article. Pages of any length and
depth are parsed in full, and malformed markup is repaired as a browser would. Rows are processed
independently, so duplicate rows, null ids and null URLs are safe. Empty input produces an empty
result. Other columns are never read.
"""

from __future__ import annotations

import difflib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.llm.block_features import (
    NUM_LINK_TYPES,
    build_element_contexts,
    extract_block_features,
)
from yearloom.llm.blocks import CONTENT, HEADER, HEADINGS, parse_leaf_blocks
from yearloom.llm.crf import LinearChainCRF, fit_crf
from yearloom.llm.layouts import RandomLayout
from yearloom.llm.tables import sample_by_hash, configure_small_batches
from yearloom.llm.words import iter_text_chunks

_PARAGRAPHS_PER_LAYOUT = 12
_FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)


def generate_weak_labels(
    pages_df: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 200_000,
    num_layouts: int = 600,
) -> DataFrame:
    """Generate weakly labelled pages (``html, main_text``) from an unlabelled crawl.

    Samples ``sample_size`` pages by hash from those of at most ``max_page_bytes``. Pages whose
    markup declares their main content are labelled from that markup. The sampled text is also
    rendered into ``num_layouts`` random layouts with known labels. If the sample has no text, the
    layouts use filler text.
    """

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled_pages, articles = [], []
        for html in itertools.chain.from_iterable(
            batch["html"].to_pylist() for batch in batches
        ):
            declared_content = _extract_declared_content(html)
            if declared_content:
                labelled_pages.append((html, "\n".join(declared_content)))
            articles.append(
                declared_content or [block.text for block in parse_leaf_blocks(html)[1]]
            )
        articles = list(filter(None, articles)) or [
            [_FILLER_TEXT] * count for count in range(1, 6)
        ]
        paragraphs = list(itertools.chain.from_iterable(articles))
        for seed, article in zip(range(num_layouts), itertools.cycle(articles)):
            labelled_pages.append(
                RandomLayout(paragraphs, seed).page(article[:_PARAGRAPHS_PER_LAYOUT])
            )
        columns = [
            pa.array([page[i] for page in labelled_pages], pa.string())
            for i in range(2)
        ]
        yield pa.record_batch(columns, ["html", "main_text"])

    sample_df = _sample_pages(
        pages_df.select(F.col("html").cast("string")), sample_size, max_page_bytes
    )
    # Add a blank page so that a task runs even if the sample is empty.
    blank_page_df = pages_df.sparkSession.range(1).select(F.lit("").alias("html"))
    sorted_df = (
        sample_df.union(blank_page_df).repartition(1).sortWithinPartitions("html")
    )
    return sorted_df.mapInArrow(label_pages, "html string, main_text string")


def fit_extractor(
    labelled_df: DataFrame, sample_size: int = 1000, max_page_bytes: int = 200_000
) -> LinearChainCRF:
    """Fit the CRF on pages whose ``main_text`` lists the content blocks of ``html``, one per line.

    Collects at most ``sample_size`` pages of at most ``max_page_bytes`` each to the driver. A null
    ``main_text`` means the page has no main content. ``labelled_df`` is read twice, so materialize
    it first.
    """
    training_df = labelled_df.select(
        "html", F.coalesce("main_text", F.lit("")).alias("main_text")
    )
    sequences, labels = [], []
    for html, main_text in _sample_pages(
        training_df, sample_size, max_page_bytes
    ).collect():
        elements, blocks = parse_leaf_blocks(html)
        texts = [block.text for block in blocks]
        is_content = [False] * len(blocks)
        matcher = difflib.SequenceMatcher(
            None, texts, main_text.split("\n"), autojunk=False
        )
        for start, _, length in matcher.get_matching_blocks():
            is_content[start : start + length] = [True] * length
        sequences.append(extract_block_features(elements, blocks))
        labels.append(is_content)
    return fit_crf(sequences, labels, NUM_LINK_TYPES)


def extract_page_text(html: str | None, model: LinearChainCRF) -> str:
    """Return the blocks of a page that the model classifies as main content, one per line."""
    elements, blocks = parse_leaf_blocks(html or "")
    is_content = model.decode(extract_block_features(elements, blocks))
    return "\n".join(block.text for block in itertools.compress(blocks, is_content))


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text from ``page_id, url, html`` rows, returning ``page_id, url, text``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = [
                extract_page_text(html, model) for html in chunk["text"].to_pylist()
            ]
            yield chunk.set_column(2, "text", pa.array(texts, chunk["text"].type))

    input_df = pages_df.select(
        "page_id", "url", F.col("html").cast("string").alias("text")
    )
    return configure_small_batches(input_df).mapInArrow(
        extract_batches, input_df.schema
    )


def _sample_pages(
    pages_df: DataFrame, sample_size: int, max_page_bytes: int
) -> DataFrame:
    return sample_by_hash(
        pages_df.filter(F.octet_length("html") <= max_page_bytes), sample_size
    )


def _extract_declared_content(html: str) -> list[str]:
    """Return the blocks that the markup declares as content, plus the headings in its header."""
    elements, blocks = parse_leaf_blocks(html)
    contexts = build_element_contexts(elements, blocks)
    return [
        text
        for text, element, _, _ in blocks
        if contexts[element].trail == CONTENT
        or (contexts[element].trail == CONTENT + HEADER and element.tag in HEADINGS)
    ]
