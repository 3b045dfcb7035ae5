"""Reports and extracts built from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.datasets import ACCIDENTS, FATALITIES, Dataset
from yearloom.plans import extracts
from yearloom.plans.summary import build_summary, refresh_summary
from yearloom.queries import sql
from yearloom.queries.tables import TableReader, create_lake, run_per_dataset
from yearloom.reports import breakdowns, rankings, trends
from yearloom.session import parallel_map
from yearloom.sources.derived import VersionedTable


def yearly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents, deaths, and deaths per 100 accidents for each year.

    Covers both the stored years and those the next load will add. A metric is null if its dataset
    has no data for that year.
    """
    tables = TableReader(spark, data_dir)

    def read_all_years(dataset: Dataset) -> DataFrame:
        return trends.union_missing_years(tables.stored(dataset), tables.sheet(dataset))

    return trends.build_yearly_overview(
        *parallel_map(spark, read_all_years, (ACCIDENTS, FATALITIES))
    )


YEARLY_OVERVIEW_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT year,
  (sum(coalesce(figure, 0)) FILTER (dataset = 'state'))::BIGINT AS accidents,
  (sum(coalesce(figure, 0)) FILTER (dataset = 'people-killed'))::BIGINT AS people_killed,
  100 * people_killed::DOUBLE / nullif(accidents, 0) AS killed_per_100
FROM loaded WHERE year IS NOT NULL GROUP BY year
"""


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the apparent and like-for-like year-over-year change in accidents and deaths.

    Because missing values are stored as 0, a unit that stops reporting looks like an improvement,
    and a single typo such as ``4e9`` can dominate a year's total. The like-for-like change uses
    only rows with a count from 0 to 999,999 in both years.
    """
    tables = TableReader(spark, data_dir)
    return run_per_dataset(
        spark, lambda dataset: trends.compute_matched_changes(tables.sheet(dataset))
    )


LIKE_FOR_LIKE_CHANGE_SQL = f"""
WITH {sql.CELLS_CTE}, earlier AS (SELECT dataset, sl_no, year + 1 AS year, n::BIGINT AS was FROM cells)
SELECT dataset, year, count(*) FILTER (is_matched) AS matched_rows,
  100 * (sum(figure) - sum(was)) / nullif(sum(was), 0) AS apparent_change_pct,
  100 * sum(n - was) FILTER (is_matched) / nullif(sum(was) FILTER (is_matched), 0)
    AS matched_change_pct
FROM (SELECT *, n BETWEEN 0 AND 999999 AND was BETWEEN 0 AND 999999 AS is_matched
  FROM cells JOIN earlier USING (dataset, sl_no, year))
GROUP BY dataset, year
"""


def top_states_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by accidents for each year, with their previous year's rank.

    Tied states share a rank and are all included. The previous rank is computed over all states.
    """
    top_df = rankings.get_top_labels(
        TableReader(spark, data_dir).stored(ACCIDENTS), places=10
    )
    return ACCIDENTS.rename(top_df).withColumnRenamed("rank", "state_rank")


TOP_STATES_PER_YEAR_SQL = f"""
WITH {sql.STATE_TOTALS_CTE}, ranked AS (
  SELECT *, (rank() OVER (PARTITION BY year ORDER BY total DESC))::INTEGER AS state_rank
  FROM totals)
SELECT this.*, earlier.state_rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.state_ut = this.state_ut AND earlier.year = this.year::BIGINT - 1
WHERE this.state_rank <= 10
"""


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly accidents, change, three-year moving average and running total.

    Windows are based on calendar years, so the change is null if the previous year has no rows.
    """
    return ACCIDENTS.rename(
        trends.compute_year_over_year(TableReader(spark, data_dir).stored(ACCIDENTS))
    )


STATE_YEAR_OVER_YEAR_SQL = f"""
WITH {sql.STATE_TOTALS_CTE}, pairs AS (
  SELECT this.*, this.year::BIGINT - other.year AS back, other.total AS other_total
  FROM totals this JOIN totals other ON other.state_ut = this.state_ut AND other.year <= this.year)
SELECT state_ut, year, total, total - max(other_total) FILTER (back = 1) AS change,
  100 * change::DOUBLE / nullif(total - change, 0) AS change_pct,
  avg(other_total) FILTER (back <= 2) AS mean_3y, sum(other_total)::BIGINT AS running_total
FROM pairs GROUP BY state_ut, year, total
"""


def collision_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per collision type and each type's share of the yearly total.

    Types that differ only in case or spacing are grouped under one lowercase label.
    """
    shares_df = breakdowns.compute_label_shares(
        TableReader(spark, data_dir).stored(FATALITIES)
    )
    return FATALITIES.rename(shares_df.withColumnRenamed("label", "collision_type"))


COLLISION_TYPE_SHARES_SQL = """
SELECT *, people_killed / nullif(sum(people_killed) OVER (PARTITION BY year), 0)::DOUBLE AS share
FROM (
  SELECT year,
    nullif(trim(regexp_replace(lower(type_of_collision), ' +', ' ', 'g'), ' '), '')
      AS collision_type,
    coalesce(sum(people_killed), 0)::BIGINT AS people_killed
  FROM stored_fatalities WHERE year IS NOT NULL GROUP BY ALL)
"""


def accident_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of accident totals by year and state, by year, by state and overall.

    Dashboards filter on ``grain``, which also distinguishes a null year or state from a subtotal.
    """
    accidents_df = TableReader(spark, data_dir).stored(ACCIDENTS)
    return ACCIDENTS.rename(
        breakdowns.compute_subtotals(accidents_df, label_name="state")
    )


ACCIDENT_SUBTOTALS_SQL = """
SELECT ['year_state', 'year', 'state', 'all'][grouping(year, state_ut) + 1] AS grain,
  year, state_ut, count(*) AS row_count, coalesce(sum(accident), 0)::BIGINT AS total
FROM stored_accidents GROUP BY CUBE (year, state_ut)
"""


def accident_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of states that account for 50% and 80% of each year's accidents.

    Lower counts mean targeted measures can have more impact. Only states with a positive total
    are included.
    """
    concentration_df = rankings.compute_concentration(
        TableReader(spark, data_dir).stored(ACCIDENTS)
    )
    return concentration_df.toDF(
        *(name.replace("labels", "states") for name in concentration_df.columns)
    )


ACCIDENT_CONCENTRATION_SQL = f"""
WITH {sql.STATE_TOTALS_CTE}, running AS (
  SELECT year, total AS own, sum(total) OVER (PARTITION BY year) AS whole,
    sum(total) OVER (PARTITION BY year ORDER BY total DESC, state_ut) - total AS above
  FROM totals WHERE total > 0)
SELECT year, count(*) AS states, whole::BIGINT AS total, max(own) / whole::DOUBLE AS top_share,
  count(*) FILTER (2 * above < whole) AS states_for_half,
  count(*) FILTER (5 * above < 4 * whole) AS states_for_80
FROM running GROUP BY year, whole
"""


def state_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each state's yearly accidents and find its peak year.

    ``slope`` is in accidents per year, and ``r_squared`` measures goodness of fit. Years without
    rows are excluded.
    """
    return ACCIDENTS.rename(
        trends.fit_trend_lines(TableReader(spark, data_dir).stored(ACCIDENTS))
    )


STATE_TREND_LINES_SQL = f"""
WITH {sql.STATE_TOTALS_CTE}
SELECT state_ut, count(*)::INTEGER AS year_count,
  first(year ORDER BY total DESC, year) AS peak_year, max(total) AS peak_total,
  CASE WHEN count(*) > 1 THEN regr_slope(total, year) END AS slope,
  CASE WHEN min(total) < max(total) THEN corr(total, year) ** 2 END AS r_squared
FROM totals GROUP BY state_ut
"""


def export_wide_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fatalities table as wide-format CSV for spreadsheet users, and read it back.

    The table is pivoted to one row per collision type and one column per stored year. Missing
    values are written as ``NA`` and read back as null.
    """
    export_path = create_lake(spark).path("export")
    extracts.export_sheet(
        TableReader(spark, data_dir).stored(FATALITIES), FATALITIES, export_path
    )
    return FATALITIES.rename(extracts.read_exported_sheet(spark, export_path))


EXPORT_WIDE_SHEET_SQL = """
WITH sums AS (
  SELECT type_of_collision, year, sum(people_killed)::BIGINT AS figure FROM stored_fatalities
  WHERE year IS NOT NULL AND type_of_collision <> '' GROUP BY ALL),
labels AS (
  SELECT type_of_collision, map(list(year), list(figure)) AS by_year,
    (SELECT list(DISTINCT year ORDER BY year) FROM sums) AS years
  FROM sums GROUP BY type_of_collision)
SELECT type_of_collision, years, list_transform(years, lambda y: by_year[y]) AS figures FROM labels
"""


def refresh_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-state accident summary, then incrementally merge in the sheet's new years.

    The result matches a full rebuild after the load, but the refresh processes only the new
    years.
    """
    tables = TableReader(spark, data_dir)
    summary_table = VersionedTable(spark, create_lake(spark).path("state_summary"))
    build_summary(tables.stored(ACCIDENTS), summary_table)
    sheet = tables.sheet(ACCIDENTS)
    refresh_summary(summary_table, sheet.years, sheet.figures)
    return ACCIDENTS.rename(summary_table.read())


REFRESH_STATE_SUMMARY_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT label AS state_ut, min(year) AS first_year, max(year) AS last_year,
  count(DISTINCT year)::INTEGER AS year_count, count(*) AS row_count,
  coalesce(sum(figure), 0)::BIGINT AS total
FROM loaded WHERE dataset = 'state' AND year IS NOT NULL AND label <> '' GROUP BY label
"""


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data series for all dashboard charts as a single table.

    ``chart`` identifies the series: totals and shares ``by_year``, ``by_label`` and
    ``by_year_label`` for both datasets, and ``killed_per_100`` accidents by year.
    """
    tables = TableReader(spark, data_dir)
    extract_table = VersionedTable(spark, create_lake(spark).path("dashboard"))
    return extracts.publish_dashboard(
        tables.stored(ACCIDENTS), tables.stored(FATALITIES), extract_table
    )


DASHBOARD_EXTRACTS_SQL = f"""
WITH {sql.STORED_CTE}, sums AS (
  SELECT ['by_year_label', 'by_year', 'by_label'][grouping(year, label) + 1] AS chart,
    dataset, year, label, coalesce(sum(figure), 0)::DOUBLE AS value
  FROM (SELECT * REPLACE (nullif(label, '') AS label) FROM held WHERE year IS NOT NULL)
  GROUP BY GROUPING SETS ((dataset, year, label), (dataset, year), (dataset, label)))
SELECT *, value / nullif(sum(value) OVER (
  PARTITION BY chart, dataset, if(chart = 'by_year_label', year, NULL)), 0) AS share
FROM sums
UNION ALL
SELECT 'killed_per_100', NULL, year, NULL, 100 * deaths.value / accidents.value, NULL
FROM sums accidents JOIN sums deaths USING (chart, year)
WHERE chart = 'by_year' AND accidents.dataset = 'state' AND deaths.dataset = 'people-killed'
  AND accidents.value <> 0
"""
