"""Dataset definitions and their column name mappings.

Internally, every long-format table has the columns ``year``, ``label`` and ``figure``. A
:class:`Dataset` maps these to and from the names used in files and warehouse tables, so the
same job works for every dataset.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dataset:
    """Definition of a dataset of yearly values.

    ``name`` identifies it on the command line and in directory names. ``label_header`` is the
    header of the label column in its wide-format CSV files. ``label_column`` and
    ``figure_column`` are the column names in its warehouse table.
    """

    name: str
    label_header: str
    label_column: str
    figure_column: str

    @property
    def columns(self) -> tuple[str, str, str]:
        """The column names of the warehouse table and the raw CSV files, in order."""
        return "year", self.label_column, self.figure_column

    @property
    def schema(self) -> str:
        """The DDL schema of the warehouse table."""
        return f"year int, `{self.label_column}` string, `{self.figure_column}` int"

    def filled_in(self, template: str) -> str:
        """Replace ``{dataset}`` in a table name template with this dataset's name, using _ for -."""
        return template.replace("{dataset}", self.name.replace("-", "_"))

    def to_table(self, df: DataFrame) -> DataFrame:
        """Turn ``year, label, figure`` into the columns of the warehouse table."""
        return df.select("year", "label", "figure").toDF(*self.columns)

    def from_table(self, df: DataFrame) -> DataFrame:
        """Turn the columns of the warehouse table into ``year, label, figure``.

        Some warehouses have only 64-bit integers, which would give the same rows other checksums.
        """
        year, label, figure = map(F.col, self.columns)
        typed_df = df.select(year.cast("int"), label.cast("string"), figure.cast("int"))
        return typed_df.toDF("year", "label", "figure")

    def rename(self, report_df: DataFrame) -> DataFrame:
        """Rename a report's ``label`` and ``figure`` columns, if present, to this dataset's names."""
        return report_df.withColumnsRenamed(
            {"label": self.label_column, "figure": self.figure_column}
        )


ACCIDENTS = Dataset("state", "States/UTs", "state_ut", "accident")
FATALITIES = Dataset(
    "people-killed", "Type of Collision", "type_of_collision", "people_killed"
)
DATASETS = (ACCIDENTS, FATALITIES)


def dataset_named(name: str | Dataset) -> Dataset:
    """Look up a built-in dataset by exact name; a :class:`Dataset` is returned unchanged."""
    if isinstance(name, Dataset):
        return name
    datasets_by_name = {dataset.name: dataset for dataset in DATASETS}
    if name not in datasets_by_name:
        raise ValueError(
            f"unknown dataset {name!r}; the known ones are {', '.join(datasets_by_name)}"
        )
    return datasets_by_name[name]


def is_known_dataset(datasets: Iterable[Dataset] = DATASETS) -> Column:
    """Check whether the ``dataset`` column exactly matches a dataset name; false for null."""
    dataset_col = F.col("dataset")
    return dataset_col.isNotNull() & dataset_col.isin(
        [dataset.name for dataset in datasets]
    )
