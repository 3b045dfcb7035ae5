"""Incrementally load wide road-accident sheets into long-format tables keyed by year."""

from yearloom.datasets import ACCIDENTS, DATASETS, FATALITIES, Dataset, dataset_named
from yearloom.operators.tally import Tally, YearsNotLanded
from yearloom.plans.load import append_missing_years, backfill, load_missing_years
from yearloom.plans.publish import audit_and_append, publish_missing_years, publish_year
from yearloom.plans.recovery import restore_table, withdraw_load
from yearloom.session import build_session
from yearloom.sources.csv_files import BrokenQuoting
from yearloom.sources.lake import Lake
from yearloom.sources.sheets import Sheet, UnusableSheet, read_sheet
from yearloom.sources.warehouse import CatalogTable, ConnectorTable, FolderTable, Table

__all__ = [
    "ACCIDENTS",
    "DATASETS",
    "FATALITIES",
    "BrokenQuoting",
    "CatalogTable",
    "ConnectorTable",
    "Dataset",
    "FolderTable",
    "Lake",
    "Sheet",
    "Table",
    "Tally",
    "UnusableSheet",
    "YearsNotLanded",
    "append_missing_years",
    "audit_and_append",
    "backfill",
    "build_session",
    "dataset_named",
    "load_missing_years",
    "publish_missing_years",
    "publish_year",
    "read_sheet",
    "restore_table",
    "withdraw_load",
]
