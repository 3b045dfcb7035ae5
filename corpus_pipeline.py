"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Its
output is materialized as Parquet in the cluster's shared directory and read back as the next
stage's input, so losing an executor only recomputes part of one stage. To write the shards::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TARGET

Every stage accepts nulls in any column, texts of any length and an empty table. The first stage
drops null and empty texts, and the second removes duplicate rows. Extra columns pass through
regardless of name, except that the last stage overwrites any that collide with its output columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from yearloom.llm import decontamination, jaccard, mixing, quality, sharding
from yearloom.llm.queries import (
    NUM_SHARDS,
    read_table,
    build_standard_mix_plan,
    with_sharding_method,
)
from yearloom.session import build_session
from yearloom.sources.storage import (
    materialize,
    scratch_folder,
    get_shared_folder,
    temporary_results,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the isolation forest."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Repeated documents keep their ID."""
    with scratch_folder(spark) as scratch_dir:
        plan = build_standard_mix_plan(
            materialize(mixing.compute_document_sizes(docs), scratch_dir)
        )
    return mixing.mix_documents(docs, plan)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot for :func:`sharding.write_shards`."""
    return with_sharding_method(sharding.with_shards(docs, NUM_SHARDS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the last stage's files are retained."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for name, stage in STAGES:
            parent_dir = (
                get_shared_folder(spark) if name == STAGES[-1][0] else scratch_dir
            )
            with temporary_results(spark):
                docs = materialize(stage(spark, docs, sf_dir), parent_dir)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="a new folder")
    args = parser.parse_args(arguments)
    sharding.write_shards(run(build_session(), args.tables), args.target)


if __name__ == "__main__":
    main()
