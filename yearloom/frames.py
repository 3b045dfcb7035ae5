"""DataFrame utilities."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report or header, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, as in ``Sl. No.``."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_null_rows(df: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(
        reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))
    )


def has_rows(df: DataFrame) -> bool:
    """Check whether any row exists. Unlike ``isEmpty``, this stops at the first non-empty partition."""
    return bool(df.select(F.lit(True)).take(1))
