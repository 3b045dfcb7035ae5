"""Lossless CSV reading and writing that preserves every row and round-trips text exactly.

Spark's CSV reader tolerates malformed quoting, assumes one header for all files, and cannot split
files in multiline mode. This module reads files as text, which is always splittable, and parses
each using its own header. A quote inside an unquoted field is treated as literal text. A quoted
field that is unterminated, or has text after its closing quote, fails the read.
"""

from __future__ import annotations

import csv
import itertools
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from yearloom.functions.csv_text import get_field, split_fields
from yearloom.functions.once import add_columns_once
from yearloom.session import (
    bind_to_session,
    get_shuffle_partitions,
    estimate_task_count,
    clone_session,
)

# Standard CSV with a header. By default, Spark escapes with backslashes, trims values on write, and
# drops NUL characters from quoted fields.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LAYOUT_ID_COLUMN = "_layout_no"

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?!")[^,\n]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"
_OPEN_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"

# A quote that is still open after this many bytes is treated as unterminated.
_MAX_RECORD_SIZE = 16 << 20

_ONE_TASK_PER_FILE_SETTINGS = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)

# Assembling multiline records holds whole splits in memory. With a very large minPartitionNum, Spark
# sizes splits at openCostInBytes, or at the session's maxPartitionBytes if that is smaller.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.minPartitionNum": str(2**31 - 1),
    "spark.sql.files.openCostInBytes": "4m",
}


class BrokenQuoting(ValueError):
    """Raised when malformed quoting makes a file's record boundaries ambiguous."""


@dataclass(frozen=True)
class CsvLayout:
    """A group of files under ``path`` that share the same header.

    ``file_keys`` holds the hashes of their paths, or None if all files share this layout.
    """

    spark: SparkSession
    path: str
    multiline: bool
    header: tuple[str, ...]
    header_text: str
    first_file: str
    file_keys: tuple[int, ...] | None

    @property
    def names(self) -> list[str]:
        """Column names, with empty and duplicate header names replaced by ``_c<position>``."""
        names: list[str] = []
        for position, name in enumerate(self.header):
            is_duplicate = name.lower() in map(str.lower, [*names, LAYOUT_ID_COLUMN])
            names.append(f"_c{position}" if is_duplicate or not name else name)
        return names

    def read(self, *other_layouts: CsvLayout) -> DataFrame:
        """Read the records as string columns, skipping blank records and repeated headers.

        Other layouts of the same folder are read in the same scan. Their columns are matched by
        name, and ``LAYOUT_ID_COLUMN`` holds each record's layout index, with 0 for this layout.
        """
        layouts = self, *other_layouts

        def lookup_by_layout(values: list) -> Column:
            return (
                F.get(F.lit(values), LAYOUT_ID_COLUMN)
                if len(set(values)) > 1
                else F.lit(values[0])
            )

        read_session = (
            clone_session(self.spark, _SMALL_SPLIT_SETTINGS)
            if self.multiline
            else self.spark
        )
        lines_df = bind_to_session(
            _read_lines(read_session, self.path, self.multiline), self.spark
        )
        record = F.col("record")
        if self.file_keys:
            lines_df = lines_df.filter(
                f"xxhash64(file) IN ({_format_file_keys(*layouts)})"
            )
        records_df = (
            _assemble_multiline_records(lines_df) if self.multiline else lines_df
        )
        if other_layouts:
            records_df = _with_layout_id(records_df, layouts)
        is_well_formed = ~record.contains('"') | record.rlike(_COMPLETE_RECORD_PATTERN)
        header = lookup_by_layout([layout.header_text for layout in layouts])
        is_data = (F.trim(record) != "") & (record != header)
        valid_df = records_df.filter(
            F.when(is_well_formed, is_data).otherwise(
                _raise_malformed_quote(self.multiline)
            )
        )
        parsed_df = add_columns_once(valid_df, fields=split_fields(record))
        fields = [
            get_field(F.col("fields"), lookup_by_layout(positions)).alias(name)
            for name, positions in _get_column_positions(layouts).items()
        ]
        return (
            parsed_df.select(*fields, LAYOUT_ID_COLUMN)
            if other_layouts
            else parsed_df.select(*fields)
        )


def read_layouts(spark: SparkSession, path: str, multiline: bool) -> list[CsvLayout]:
    """Group the file or files at ``path`` by header. Each task reads only the start of one file."""

    def parse_header(lines: Iterator[Row]) -> Iterator[tuple]:
        lines = itertools.dropwhile(lambda line: not line.record.strip(" \r"), lines)
        parser_lines, raw_lines = itertools.tee(lines)
        reader = csv.reader((f"{line.record}\n" for line in parser_lines), strict=True)
        try:
            header = tuple(next(reader, ()))
        except csv.Error:
            header = ()
        header_lines = list(itertools.islice(raw_lines, reader.line_num))
        if header_lines and header_lines[0].split == 0:
            header_text = (
                "\n".join(line.record for line in header_lines).removesuffix("\r")
                if header
                else ""
            )
            yield header, header_text, header_lines[0].file, header_lines[0].key

    lines_df = _read_lines(
        clone_session(spark, _ONE_TASK_PER_FILE_SETTINGS), path, multiline
    )
    # Use the RDD API because a DataFrame cannot stop each task after a few rows.
    file_headers = (
        lines_df.withColumn("key", F.xxhash64("file"))
        .rdd.mapPartitions(parse_header)
        .collect()
    )
    layouts = []
    for (header, header_text), group in itertools.groupby(
        sorted(file_headers), key=lambda entry: entry[:2]
    ):
        _, _, files, file_keys = zip(*group)
        if not header or ("\n" in header_text and not multiline):
            raise BrokenQuoting(files[0] + _malformed_quote_message(multiline))
        file_keys = file_keys if len(file_keys) < len(file_headers) else None
        layouts.append(
            CsvLayout(spark, path, multiline, header, header_text, files[0], file_keys)
        )
    return layouts


@contextmanager
def reporting_broken_quoting() -> Iterator[None]:
    """Re-raise Spark job failures caused by malformed quoting as :class:`BrokenQuoting`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(
            r"\S+ has a quoted field that .*? closing quote", str(error)
        ):
            raise BrokenQuoting(error_match[0]) from error
        raise


def _malformed_quote_message(multiline: bool) -> str:
    reason = "never closes" if multiline else "spans lines although multiline is off"
    return f" has a quoted field that {reason}, or has text after its closing quote"


def _raise_malformed_quote(multiline: bool) -> Column:
    return F.raise_error(F.concat("file", F.lit(_malformed_quote_message(multiline))))


def _format_file_keys(*layouts: CsvLayout) -> str:
    return ", ".join(str(key) for layout in layouts for key in layout.file_keys)


def _with_layout_id(records_df: DataFrame, layouts: Sequence[CsvLayout]) -> DataFrame:
    cases = (
        f"WHEN key IN ({_format_file_keys(layout)}) THEN {layout_id}"
        for layout_id, layout in enumerate(layouts)
    )
    keyed_df = records_df.withColumn("key", F.xxhash64("file"))
    return add_columns_once(
        keyed_df, **{LAYOUT_ID_COLUMN: F.expr(f"CASE {' '.join(cases)} END")}
    )


def _get_column_positions(layouts: Sequence[CsvLayout]) -> dict[str, list[int | None]]:
    """Map each column to its position in each layout, or None if absent. Names are case-insensitive."""
    canonical_names: dict[str, str] = {}
    positions: dict[str, list[int | None]] = {}
    for layout_id, layout in enumerate(layouts):
        for position, name in enumerate(layout.names):
            column = canonical_names.setdefault(name.lower(), name)
            positions.setdefault(column, [None] * len(layouts))[layout_id] = position
    return positions


def _read_lines(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read each line as ``file, split, record``, preserving carriage returns in multiline fields."""
    try:
        text_df = spark.read.text(path, lineSep="\n" if multiline else None)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"{path} does not exist") from error
        raise
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("file", "split", "record")


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records without requiring any task to read more than one file split.

    The quote state after a line, open (1) or closed (0), depends on the state before it. Each line
    either sets the state (``settles``), toggles it (``flips``) or leaves it unchanged. A whole split
    has one of the same three effects, so one summary per split determines every split's initial
    state. Only splits that start or end inside a quote are processed again, to merge the fragments
    of records that cross split boundaries.
    """

    def quote_state_after(text: Column) -> Column:
        state = F.when(text.rlike(_COMPLETE_RECORD_PATTERN), 0).when(
            text.rlike(_OPEN_RECORD_PATTERN), 1
        )
        return F.when(F.col("record").contains('"'), state)

    # With fewer partitions than spark.sql.shuffle.partitions, the join may shuffle the lines again.
    num_partitions = max(
        estimate_task_count(lines_df), get_shuffle_partitions(lines_df.sparkSession)
    )
    candidate_states_df = add_columns_once(
        lines_df.withColumn("place", F.monotonically_increasing_id()),
        if_closed=quote_state_after(F.col("record")),
        if_open=quote_state_after(F.concat(F.lit('"'), "record")),
    )
    # If an assumed state yields malformed quoting, either it is wrong or the record fails later.
    if_closed = F.coalesce("if_closed", "if_open")
    if_open = F.coalesce("if_open", "if_closed")
    transitions = {
        "settles": F.when(if_closed == if_open, if_closed),
        "flips": if_closed > if_open,
    }
    lines_df = candidate_states_df.withColumns(transitions).drop("if_closed", "if_open")

    splits_df = lines_df.groupBy("file", "split").agg(
        F.max(F.when(F.col("settles").isNotNull(), F.struct("place", "settles"))).alias(
            "last"
        ),
        F.collect_list(F.when(F.col("flips"), F.col("place"))).alias("flipped"),
    )
    trailing_flips = F.size(
        F.filter(
            "flipped", lambda line_id: line_id > F.coalesce("last.place", F.lit(-1))
        )
    )
    transitions = {
        "settles": (F.col("last.settles") + trailing_flips) % 2,
        "flips": trailing_flips % 2 == 1,
    }
    file_window = Window.partitionBy("file").orderBy("split")
    split_states_df = _with_quote_states(
        splits_df.withColumns(transitions), file_window, F.lit(0)
    )
    state_cols = F.col("before").alias("entry"), F.col("after").alias("exit")
    boundaries_df = split_states_df.select("file", "split", *state_cols)

    split_window = Window.partitionBy("file", "split").orderBy("place")
    partitioned_df = lines_df.repartition(num_partitions, "file", "split")

    def build_fragments(selected_splits_df: DataFrame) -> DataFrame:
        # Each task has only a few splits, so use a hash join to avoid sorting its lines.
        joined_df = partitioned_df.join(
            selected_splits_df.hint("shuffle_hash"), ["file", "split"]
        )
        return _merge_fragments(
            _with_quote_states(joined_df, split_window, F.col("entry")),
            ["file", "split"],
            ["place"],
        )

    is_partial = F.col("before") + F.col("after") > 0
    complete_df = build_fragments(boundaries_df).filter(~is_partial)
    partial_df = build_fragments(
        boundaries_df.filter(F.col("entry") + F.col("exit") > 0)
    ).filter(is_partial)
    merged_df = _merge_fragments(partial_df, ["file"], ["split", "place"])
    records_df = complete_df.select("file", "record").union(
        merged_df.select("file", "record")
    )
    return records_df.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _with_quote_states(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row."""
    flip_counts_df = df.withColumn("turns", F.count_if("flips").over(window))
    state_offset = F.last(F.col("settles") + F.col("turns"), ignorenulls=True).over(
        window
    )
    states_df = flip_counts_df.withColumn(
        "after", (F.coalesce(state_offset, initial_state) + F.col("turns")) % 2
    )
    return states_df.withColumn(
        "before", F.coalesce(F.lag("after").over(window), initial_state)
    )


def _merge_fragments(
    fragments_df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Append each fragment that starts inside a quote to the previous fragment in its group."""
    record_number = F.count_if(F.col("before") == 0).over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*order_cols, "record")))[
        "record"
    ]
    is_within_limit = F.sum(F.octet_length("record")) <= _MAX_RECORD_SIZE
    grouped = fragments_df.withColumn("number", record_number).groupBy(
        *group_cols, "number"
    )
    return grouped.agg(
        F.min("place").alias("place"),
        F.min("before").alias("before"),
        F.min("after").alias("after"),
        F.when(is_within_limit, F.array_join(sorted_fragments, "\n"))
        .otherwise(_raise_malformed_quote(True))
        .alias("record"),
    )
