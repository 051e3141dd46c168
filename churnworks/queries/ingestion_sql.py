"""DuckDB reference SQL for the CSV ingestion and export queries."""

from churnworks.queries.common_sql import (
    BOTH_SPLITS,
    CUSTOMER_COLUMNS,
    CUSTOMER_DOUBLE_COLUMNS,
    CUSTOMER_NUMERIC_COLUMNS,
    CUSTOMERS,
    render_per_column,
    parse_number,
    unpivot,
)

_MISSING_MARKERS = """'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                      '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_TEXT_COLUMNS = [
    name for name in CUSTOMER_COLUMNS[1:-1] if name not in CUSTOMER_NUMERIC_COLUMNS
]

TEXT_RECORDS = f"""(
    SELECT line_id, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(CUSTOMER_COLUMNS, 1))}
    FROM (SELECT line_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                     .list_transform(lambda f: IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
                     .list_transform(lambda f: IF(f IN ({_MISSING_MARKERS}), NULL, f)) AS fields
          FROM retail_csv WHERE line_no > 0 AND line <> '')
    WHERE len(fields) <= {len(CUSTOMER_COLUMNS)})"""


def _cast_column(name: str) -> str:
    if name in _TEXT_COLUMNS:
        return name
    if name in CUSTOMER_DOUBLE_COLUMNS:
        return f"{parse_number(name)} AS {name}"
    sql_type = "INT" if name == "churn" else "BIGINT"
    return f"CASE WHEN {parse_number(name)} % 1 = 0 THEN TRY_CAST({name} AS {sql_type}) END AS {name}"


NUMBERED_RECORDS = f"SELECT line_id, {render_per_column(CUSTOMER_COLUMNS, _cast_column)} FROM {TEXT_RECORDS}"

TYPED_RECORDS = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_RECORDS})"

INFERRED_TYPES = f"""
    SELECT name AS column_name, place + 1 AS column_no,
           CASE WHEN count(value) = 0 THEN 'double'
                WHEN count(value) = count(TRY_CAST(value AS BIGINT))
                                    FILTER (WHERE regexp_full_match(value, ' *[+-]?[0-9]+ *')) THEN 'bigint'
                WHEN count(value) = count({parse_number("value")}) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS records, count(*) - count(value) AS missing_count
    FROM {unpivot(TEXT_RECORDS, "1", CUSTOMER_COLUMNS, "VARCHAR")} GROUP BY name, place"""

EXPORTED_CUSTOMERS = f"""SELECT * REPLACE ({render_per_column(_TEXT_COLUMNS, "nullif(@, '') AS @")}) FROM {CUSTOMERS}"""

REINGESTED_CUSTOMERS = f"""
    SELECT * REPLACE ({render_per_column(_TEXT_COLUMNS, f"IF(@ IN ({_MISSING_MARKERS}), NULL, @) AS @")}) FROM {CUSTOMERS}"""

RELOADED_SPLITS = f"SELECT * FROM {BOTH_SPLITS}"
