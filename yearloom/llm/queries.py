"""Queries that run each operator on a folder of corpus tables, as functions of ``(spark, data_dir)``.

=================  =============================================
``documents``      ``doc_id, text, lang, source, n_chars``
``labels``         ``doc_id, quality`` for some of the documents
``benchmark``      ``item_id, text``
``pages``          ``page_id, url, html``
``conversations``  ``conv_id, turn, role, text``
=================  =============================================

Where a query can be expressed in DuckDB, the equivalent SQL is defined next to it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.frames import has_rows, create_small_df
from yearloom.llm import (
    chat,
    decontamination,
    extraction,
    jaccard,
    language,
    mixing,
    quality,
    sharding,
    token_store,
    url_rules,
)
from yearloom.sources.storage import join, materialize, new_folder_path, scratch_folder

END_OF_DOCUMENT = 2
NUM_SHARDS = 16

# Weights are assigned round-robin. The mix is 1.5x the corpus, with at most two copies of a row.
SOURCE_WEIGHTS = 3, 1, 2
MIX_SHARE = 1.5
MAX_REPETITION = 2

URL_RULES = (
    (url_rules.ALLOW, "com", "/"),
    (url_rules.BLOCK, "example.com", "/en/"),
    (url_rules.ALLOW, "www.example.com", "/en/"),
    (url_rules.BLOCK, "net", "/es/"),
    (url_rules.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    statistics = materialize(
        quality.compute_rule_statistics(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(statistics, model)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read each document back by key and checksum it."""
    docs = read_table(spark, data_dir, "documents")
    store = token_store.write_tokens(
        docs, new_folder_path(spark, prefix="tokens"), END_OF_DOCUMENT
    )
    tokens = token_store.read_all_tokens(spark, store)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
), split AS (
    SELECT is_document, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT is_document, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT is_document, id, place, list(word) OVER (
        PARTITION BY is_document, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM runs WHERE NOT is_document AND (len(run) = 10 OR place = 0)
), passages AS (
    SELECT id, place, width, array_to_string(run[1:width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON len(run) >= width
    WHERE is_document
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT id, item, unnest(range(place, place + width)) AS hit
          FROM passages JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE is_document
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


URL_VERDICTS_SQL = f"""
WITH rules(action, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parsed LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and which of :data:`URL_RULES` matched."""
    rules = create_small_df(spark, URL_RULES, url_rules.RULES_SCHEMA)
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def build_standard_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a :data:`SOURCE_WEIGHTS` mix from materialized :func:`mixing.compute_document_sizes`."""
    with scratch_folder(sizes.sparkSession) as scratch:
        weights = mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS, scratch)
        return mixing.plan_mix(sizes, weights, MIX_SHARE, MAX_REPETITION)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sizes = materialize(
        mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    )
    copy_counts = mixing.with_copy_counts(sizes, build_standard_mix_plan(sizes))
    sampled_size = (F.col("copies") * F.col("row.size")).alias("taken")
    return copy_counts.select(
        "row.doc_id", "row.size", "source_size", "target", sampled_size, "copies"
    )


def with_sharding_method(assignments: DataFrame) -> DataFrame:
    """Record the sharding method, ``bytes``, which does not define placement after adding a shard."""
    return assignments.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in 16 size-balanced shards, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    assignments = with_sharding_method(sharding.assign_shards(docs, NUM_SHARDS))
    return assignments.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, decode the result, and hash the turns and the text selected by the loss mask.

    SHA-256 must be computed sequentially, so one task streams through each conversation's pieces.
    Only multi-part conversations need an extra shuffle for this.
    """
    chat_format = chat.ChatFormat()
    count_columns = "n_turns", "loss_chars", "formatted_chars"
    hash_columns = "turns_sha256", "loss_sha256"

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [(name, pa.int64()) for name in ("conv_id", *count_columns)]
        schema = pa.schema(fields + [(name, pa.string()) for name in hash_columns])
        buffer = []
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, pieces in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            totals, hashers = dict.fromkeys(count_columns, 0), {
                name: hashlib.sha256() for name in hash_columns
            }
            for piece in pieces:
                totals = {name: total + piece[name] for name, total in totals.items()}
                for name, hasher in hashers.items():
                    hasher.update(piece[name].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            buffer.append({"conv_id": conv_id, **totals, **digests})
            if len(buffer) == 10_000:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def build_pieces(df: DataFrame) -> DataFrame:
        newline = F.lit("\n")
        loss_text = F.array_join("learned", "")
        lines = F.transform(
            "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
        )
        return chat.decode_chats(chat.format_parts(df, chat_format)).select(
            "conv_id",
            "part",
            "piece",
            F.size("turns").alias("n_turns"),
            F.length(loss_text).alias("loss_chars"),
            F.length("formatted").alias("formatted_chars"),
            F.array_join(lines, "").alias("turns_sha256"),
            loss_text.alias("loss_sha256"),
        )

    def compute_digests(pieces: DataFrame) -> DataFrame:
        numeric_fields = ", ".join(
            f"{name} bigint" for name in ("conv_id", *count_columns)
        )
        digests = pieces.mapInArrow(
            digest_batches, f"{numeric_fields}, turns_sha256 string, loss_sha256 string"
        )
        return digests.select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )

    turns_with_parts = chat.assign_parts(turns, chat_format)
    multi_part_ids = materialize(
        turns_with_parts.filter(F.col("part") > 0).select("conv_id").distinct()
    )
    if not has_rows(multi_part_ids):
        return compute_digests(build_pieces(turns_with_parts))
    single_part, multi_part = map(
        build_pieces, chat.split_conversations(turns_with_parts, multi_part_ids)
    )
    repartitioned = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return compute_digests(single_part).union(compute_digests(repartitioned))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on weak labels from the crawl's markup."""
    pages = read_table(spark, data_dir, "pages")
    with scratch_folder(spark) as scratch:
        model = extraction.fit_extractor(
            materialize(extraction.generate_weak_labels(pages), scratch)
        )
    texts = extraction.extract_main_text(pages, model)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )
