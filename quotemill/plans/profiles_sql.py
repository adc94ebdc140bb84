"""DuckDB reference queries for the exact results in `profiles`."""

from quotemill.plans import common_sql as sql

_TABLES = {
    "prices": sql.PRICE_FIELDS,
    "companies": sql.COMPANY_FIELDS,
    "quotes": sql.QUOTE_FIELDS,
}
_RAW_FILE_LAYOUTS = {
    "price_lines": (",", sql.PRICE_FIELDS),
    "company_lines": (",", sql.COMPANY_FIELDS),
    "quote_lines": (";", sql.QUOTE_FIELDS),
}
_NUMERIC_COLUMNS = (*sql.PRICE_COLUMNS, "volume")


def _select_column_values(table: str, column: str) -> str:
    """Return SQL that selects a column as `v` (null if missing) and populates `text` or `number` based on its type."""
    is_text = column in sql.COMPANY_FIELDS
    expr = (
        f"nullif({column}, '')"
        if is_text
        else sql.finite_or_null(column) if column in sql.PRICE_COLUMNS else column
    )
    return f"""(
        SELECT {expr} AS v, {"v" if is_text else "NULL"}::VARCHAR AS text,
               {"v" if column in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS number
        FROM {table})"""


def _table_overview(table: str, columns: list[str]) -> str:
    missing_checks = {column: f"{column} IS NULL" for column in columns}
    missing_checks |= {
        column: f"coalesce({column} = '', true)"
        for column in columns
        if column in sql.COMPANY_FIELDS
    }
    missing_checks |= {
        column: f"coalesce(isnan({column}), true)"
        for column in columns
        if column in sql.PRICE_COLUMNS
    }
    return f"""
        SELECT '{table}' AS source, count(*) AS row_count, {len(columns)} AS column_count,
               {" + ".join(f"count(*) FILTER ({predicate})" for predicate in missing_checks.values())} AS missing_cells,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
               (SELECT count(*) FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1) AS repeated_rows
        FROM {table}"""


def _column_profile(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS source, '{column}' AS column_name, count(*) - count(v) AS missing,
               count(DISTINCT v) AS distinct_values, count(v) FILTER (copies = 1) AS single_values,
               min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
               avg(length(text)) AS mean_length, min(number) AS min_value, max(number) AS max_value,
               ({"count(*) FILTER (number = 0)" if column in _NUMERIC_COLUMNS else "NULL"})::BIGINT AS zeros
        FROM (SELECT *, count(*) OVER (PARTITION BY v) AS copies FROM {_select_column_values(table, column)})"""


def _top_values(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS source, '{column}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, v))::INT AS position,
               CASE WHEN number IS NULL THEN v::VARCHAR END AS text_value, number AS number_value, count(*) AS frequency
        FROM {_select_column_values(table, column)} WHERE v IS NOT NULL GROUP BY v, number QUALIFY position <= 10"""


def _unpivot_raw_fields(table: str, separator: str, columns: list[str]) -> str:
    return f"""
        SELECT '{table}' AS source, unnest({columns}) AS column_name, unnest([{", ".join(columns)}]) AS v
        FROM {sql.split_lines(table, separator, columns)} WHERE text <> '' AND text NOT LIKE 'ticker{separator}%'"""


TABLE_OVERVIEWS = " UNION ALL ".join(
    _table_overview(table, columns) for table, columns in _TABLES.items()
)
COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(table, column) for table in _TABLES for column in _TABLES[table]
)
TOP_VALUES = " UNION ALL ".join(
    _top_values(table, column) for table in _TABLES for column in _TABLES[table]
)

RAW_FILE_PROFILES = f"""
WITH cells AS ({" UNION ALL ".join(_unpivot_raw_fields(table, *layout) for table, layout in _RAW_FILE_LAYOUTS.items())})
SELECT source, column_name, count(*) AS row_count, count(*) - count(v) AS missing, count(DISTINCT v) AS distinct_values,
       min(length(v))::INT AS min_length, max(length(v))::INT AS max_length, avg(length(v)) AS mean_length,
       first(v ORDER BY copies DESC, v) AS top_value, nullif(max(copies), 0) AS top_count
FROM (SELECT *, count(v) OVER (PARTITION BY source, column_name, v) AS copies FROM cells)
GROUP BY source, column_name
"""
