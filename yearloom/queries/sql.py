"""Building blocks of the DuckDB statements that stand next to the queries."""

from __future__ import annotations

from yearloom.functions.cells import NULL_MARKERS

NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
IS_KNOWN_DATASET = "coalesce(dataset IN ('state', 'people-killed'), false)"
YEAR_COLUMNS = "COLUMNS('^y[0-9]{4}$')"


def number(cell: str) -> str:
    """The cell as a double, or null."""
    pattern = r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity) *"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN trim({cell}, ' ')::DOUBLE END"


def count(cell: str) -> str:
    """The cell's count, or null."""
    clamped = f"trunc(least(greatest({number(cell)}, -2147483648), 2147483647))"
    return f"CASE WHEN {number(cell)} IS NOT NULL THEN {clamped}::INTEGER END"


def parse_integer_sql(cell: str) -> str:
    """The cell as a whole number, or null."""
    return rf"nullif(regexp_extract({cell}, '^ *([+-]?[0-9]{{1,18}})(\.0*)? *$', 1), '')::BIGINT"


def strict(cell: str) -> str:
    """The cell as an integer schema reads it."""
    return f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN try_cast({cell} AS INT) END"


def split_fields_sql(record: str) -> str:
    """The list of a CSV record's fields, empty ones as null."""
    raw = f"""regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    text = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"list_transform({raw}, lambda f: nullif({text}, ''))"


def _sheet_cells_sql(dataset: str, table: str, label: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, sl_no, name[2:]::INTEGER AS year, label, cell
    FROM (SELECT sl_no, {label} AS label, {YEAR_COLUMNS} FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR name IN ({YEAR_COLUMNS}))"""


CELLS_CTE = f"""cells AS (
  SELECT *, {count("cell")} AS n, coalesce(n, 0) AS figure
  FROM ({_sheet_cells_sql("state", "accident_sheet", "states_uts")}
    UNION ALL {_sheet_cells_sql("people-killed", "fatality_sheet", "type_of_collision")}))"""

AVAILABLE_YEARS_CTE = """offered AS (
  SELECT dataset, try_cast(column_name[2:] AS INTEGER) AS year
  FROM (SELECT 'state' AS dataset, column_name FROM (DESCRIBE accident_sheet)
    UNION ALL SELECT 'people-killed', column_name FROM (DESCRIBE fatality_sheet))
  WHERE regexp_full_match(column_name, 'y[0-9]{4}'))"""

STORED_CTE = """held AS (
  SELECT 'state' AS dataset, year, state_ut AS label, accident AS figure FROM stored_accidents
  UNION ALL
  SELECT 'people-killed', year, type_of_collision, people_killed FROM stored_fatalities)"""

LOADED_CTE = f"""{CELLS_CTE}, {STORED_CTE}, loaded AS (
  SELECT * FROM held
  UNION ALL SELECT dataset, year, nullif(label, ''), figure
  FROM cells ANTI JOIN held USING (dataset, year))"""

STATE_TOTALS_CTE = """totals AS (
  SELECT year, state_ut, sum(coalesce(accident, 0))::BIGINT AS total FROM stored_accidents
  WHERE year IS NOT NULL AND state_ut IS NOT NULL GROUP BY ALL)"""

LINES_CTE = f"""lines AS (
  SELECT * EXCLUDE (f), len(f) AS width, f[1] AS year_text, f[2] AS label, f[3] AS cell,
    CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}') THEN f[1]::INTEGER END AS year,
    {count("f[3]")} AS n, coalesce(n, 0) AS figure
  FROM (SELECT *, {split_fields_sql("line")} AS f FROM staged_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''))"""

_RECORDS_SQL = r"""list_filter(
    regexp_extract_all(
      regexp_replace(content, '^\x{FEFF}', '') || chr(10), '((?:[^"\n]|"[^"]*")*?)\r?\n', 1),
    lambda r: trim(r, ' ') <> '')"""

FILES_CTE = f"""files AS (
  SELECT *, {split_fields_sql("records[1]")} AS header
  FROM (SELECT * EXCLUDE (content), {_RECORDS_SQL} AS records FROM sheet_files)),
file_years AS (
  SELECT file_id, try_cast(name AS INTEGER) AS year, min(position)::INTEGER AS column_no,
    count(*)::INTEGER AS occurrences
  FROM (SELECT file_id, unnest(header) AS name, generate_subscripts(header, 1) AS position
    FROM files)
  WHERE regexp_full_match(name, '[0-9]{{4}}') GROUP BY file_id, name)"""

LABEL_HEADER = "CASE dataset WHEN 'state' THEN 'States/UTs' WHEN 'people-killed' THEN 'Type of Collision' END"

FILE_CELLS_CTE = f"""{FILES_CTE},
file_rows AS (
  SELECT * EXCLUDE (record), {split_fields_sql("record")} AS f
  FROM (SELECT * EXCLUDE (records, header), unnest(records[2:]) AS record FROM files
    WHERE header[2] = {LABEL_HEADER})),
file_cells AS (
  SELECT file_id, dataset, file_path, issued_at, received_at, year, f[2] AS label,
    coalesce({count("f[column_no]")}, 0) AS figure
  FROM file_rows JOIN file_years USING (file_id))"""
