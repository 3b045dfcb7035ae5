"""Cluster spelling variants of labels without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions.labels import folded
from yearloom.functions.once import add_columns_once
from yearloom.operators.components import connected_components
from yearloom.operators.skew import with_group_aggregates
from yearloom.session import estimate_task_count
from yearloom.sources.storage import materialize, scratch_folder


def group_spelling_variants(df: DataFrame) -> DataFrame:
    """Return ``sheet_rows``, ``canonical`` spelling and ``group_size`` for each distinct ``label``.

    Labels are linked if their edit distance is at most one after normalizing case and whitespace,
    and each connected component forms a group. The group's most frequent label is canonical, with
    ties broken by ascending sort order. Null and blank labels are excluded.
    """
    label_counts_df = df.groupBy("label").agg(F.count("*").alias("sheet_rows"))
    normalized_df = add_columns_once(label_counts_df, form=folded(F.col("label")))
    aggregates = {
        "best": (F.min, F.struct(-F.col("sheet_rows"), "label")),
        "group_size": (F.sum, F.lit(1)),
    }
    with scratch_folder(df.sparkSession) as scratch:
        labels_df = materialize(
            normalized_df.filter(F.col("form").isNotNull()), scratch
        )
        forms_df = (
            labels_df.select("form")
            .repartition(estimate_task_count(labels_df), "form")
            .distinct()
        )
        components_df = connected_components(
            build_one_edit_edges(forms_df), scratch=scratch
        )
        grouped_df = labels_df.join(
            components_df, F.col("form") == F.col("node"), "left"
        ).select("label", "sheet_rows", F.coalesce("root", "form").alias("group"))
        canonical_df = with_group_aggregates(
            grouped_df, ["group"], "label", aggregates
        ).select(
            "label", "sheet_rows", F.col("best.label").alias("canonical"), "group_size"
        )
        return materialize(canonical_df)


def build_one_edit_edges(forms_df: DataFrame) -> DataFrame:
    """Return ``form, hub`` edges that connect exactly the distinct forms that are one edit apart.

    A *pattern* is a form with one wildcard, either replacing a code point or inserted between
    two. Forms are one edit apart if and only if they share a pattern. Every form matching a
    pattern is linked to the smallest such form, which takes only one edge per form, and the
    number of forms per pattern is bounded by the alphabet size.

    Generating all patterns would be quadratic in a form's length. As a blocking step, the wildcard
    first covers a whole block of positions, and only blocks shared by several forms are expanded.
    """
    size, start, stop, wildcard_pos = map(F.col, ("size", "start", "stop", "blank"))
    block_width = F.ceil(F.sqrt(size)).cast("int")
    blocks_df = (
        forms_df.select("form", F.explode(F.lit([0, 1])).alias("squeezed"))
        .withColumn("size", F.length("form") + F.col("squeezed"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, block_width)))
        .withColumn("stop", F.least(start + block_width, size))
        .withColumn("block", F.xxhash64(size, start, *_prefix_and_suffix(start, stop)))
    )
    shared_blocks_df = with_group_aggregates(
        blocks_df,
        ["block"],
        "form",
        {"forms": (F.sum, F.lit(1)), "all_squeezed": (F.min, F.col("squeezed"))},
        having=(F.col("forms") > 1) & (F.col("all_squeezed") == 0),
    )
    prefix, suffix = _prefix_and_suffix(wildcard_pos, wildcard_pos + 1)
    patterns_df = shared_blocks_df.withColumn(
        "blank", F.explode(F.sequence(start, stop - 1))
    ).select("form", prefix.alias("before"), suffix.alias("after"))
    min_form = F.min("form").over(Window.partitionBy("before", "after"))
    return patterns_df.select("form", min_form.alias("hub")).filter(
        F.col("form") != F.col("hub")
    )


def _prefix_and_suffix(start: Column, stop: Column) -> tuple[Column, Column]:
    """Return the substrings of ``form`` before and after the pattern span ``[start, stop)``."""
    return F.left("form", start), F.right("form", F.col("size") - stop)
