"""Shared test helpers."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom import ACCIDENTS, Sheet
from yearloom.frames import create_small_df
from yearloom.operators.staged import LINES_SCHEMA
from yearloom.sources.inbox import FILES_SCHEMA


def _build_sheet_schema(
    label_column: str, years: range, extra_column: str
) -> pa.Schema:
    string_columns = [label_column, *(f"y{year}" for year in years), extra_column]
    return pa.schema(
        [("sl_no", pa.int64()), *((name, pa.string()) for name in string_columns)]
    )


def _build_stored_schema(label_column: str, value_column: str) -> pa.Schema:
    return pa.schema(
        {"year": pa.int32(), label_column: pa.string(), value_column: pa.int32()}
    )


SCHEMAS = {
    "accident_sheet": _build_sheet_schema("states_uts", range(2011, 2025), "remarks"),
    "fatality_sheet": _build_sheet_schema(
        "type_of_collision", range(2014, 2025), "y2025_h1"
    ),
    "stored_accidents": _build_stored_schema("state_ut", "accident"),
    "stored_fatalities": _build_stored_schema("type_of_collision", "people_killed"),
    "staged_lines": pa.schema(
        {
            "object_id": pa.int64(),
            "line_no": pa.int64(),
            "dataset": pa.string(),
            "folder_year": pa.int32(),
            "line": pa.string(),
        }
    ),
    "sheet_files": pa.schema(
        {
            "file_id": pa.int64(),
            "dataset": pa.string(),
            "file_path": pa.string(),
            "issued_at": pa.timestamp("us"),
            "received_at": pa.timestamp("us"),
            "content": pa.string(),
        }
    ),
}


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all six tables as Parquet files; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query's, within a tolerance for doubles."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        conn.register("found", result_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {query}")
        schemas, result_sets = [], []
        for table_name in ("found", "expected"):
            schemas.append(
                [row[:2] for row in conn.execute(f"DESCRIBE {table_name}").fetchall()]
            )
            result_sets.append(
                conn.execute(f"FROM {table_name} ORDER BY ALL").fetchall()
            )
    assert schemas[0] == schemas[1]
    assert len(result_sets[0]) == len(result_sets[1])
    for found, expected in zip(*result_sets):
        assert all(map(_values_match, found, expected)), f"{found} is not {expected}"


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def make_long_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "year int, label string, figure int")


def make_files_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, FILES_SCHEMA)


def make_edition(
    file_id: int, issued: str, *records: str, received: str = "", path: str = "a"
) -> tuple:
    """Build an accident sheet file row from years (``"2020,2021"``), then rows (``"North,1,2"``)."""
    year_header, *rows = records
    numbered_rows = (f"{sl_no},{row}" for sl_no, row in enumerate(rows, start=1))
    content = "\n".join([f"Sl. No.,States/UTs,{year_header}", *numbered_rows])
    timestamps = datetime.fromisoformat(issued), datetime.fromisoformat(
        received or issued
    )
    return file_id, "state", path, *timestamps, content


def make_lines_df(
    spark: SparkSession, lines_by_partition: Mapping[tuple[str, int], list[str]]
) -> DataFrame:
    """Build raw-zone lines with one object per dataset and folder year, each with a header added."""
    rows = [
        (object_id, line_no, *partition, line)
        for object_id, (partition, lines) in enumerate(lines_by_partition.items())
        for line_no, line in enumerate(["year,label,figure", *lines], start=1)
    ]
    return create_small_df(spark, rows, LINES_SCHEMA)


def make_sheet(
    spark: SparkSession, years: Iterable[int], rows: Iterable[Sequence]
) -> Sheet:
    """Build an accident sheet from ``(label, *cells)`` rows, numbered from 1."""
    schema = ", ".join(
        ["sl_no bigint", "state string", *(f"`{year}` string" for year in years)]
    )
    numbered_rows = [(sl_no, *row) for sl_no, row in enumerate(rows, start=1)]
    return Sheet.of(create_small_df(spark, numbered_rows, schema), ACCIDENTS)


def get_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by relative path."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in files}


def find_leftover_dirs(root_dir: str | Path) -> list[Path]:
    """Return the scratch and staging directories that a job did not clean up."""
    prefixes = ("_scratch", "_temporary", ".spark-staging")
    return [
        path for path in Path(root_dir).rglob("*") if path.name.startswith(prefixes)
    ]


def assert_cleans_up_temp_dirs(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that a job leaves no new checkpoint subdirectories except those backing its result."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    result_files = " ".join(job().inputFiles())
    assert [
        subdir
        for subdir in set(checkpoint_dir.iterdir()) - existing_dirs
        if subdir.name not in result_files
    ] == []


def reference_parse_count(cell: str | None) -> int | None:
    """Parse a cell as a count in pure Python, as a reference for the Spark implementation."""
    text = (cell or "").strip(" ")
    if not re.fullmatch(r"[+-]?(Infinity|[0-9.][0-9.eE+-]*)", text):
        return None
    try:
        return int(max(-(2**31), min(2**31 - 1, float(text))))
    except ValueError:
        return None


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def write_text(path: str | Path, text: str) -> str:
    """Write text without newline translation, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
