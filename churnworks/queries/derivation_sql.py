"""DuckDB reference SQL for the feature derivation queries."""

from churnworks.queries.common_sql import (
    DERIVED_CUSTOMERS,
    DERIVED_NEW_CUSTOMERS,
    FORM_NUMERIC_COLUMNS,
    blank,
    parse_number,
    unpivot,
    with_registration_date,
)

SPEND_RATIOS = (
    f"SELECT customerid, spendperday, basketavg, recencyratio FROM {DERIVED_CUSTOMERS}"
)

DATE_PARTS = f"""
    SELECT customerid, registered_on, regyear, regmonth, regday, regweekday
    FROM {with_registration_date("retail_customers", "registrationdate")} JOIN {DERIVED_CUSTOMERS} USING (customerid)"""

IP_FEATURES = f"SELECT customerid, privateip, ipver FROM {DERIVED_CUSTOMERS}"

NEW_CUSTOMER_FEATURES = f"SELECT * FROM {DERIVED_NEW_CUSTOMERS}"

_FORM_TEXT_COLUMNS = [
    *FORM_NUMERIC_COLUMNS,
    "gender",
    "region",
    "recency",
    "churnrisk",
    "agentnote",
]

NUMERIC_TEXT_COUNTS = f"""
    SELECT name AS column_name, count(*) FILTER (WHERE {blank("value")}) AS blank_count,
           count(number) AS numeric_count, count(*) - blank_count - numeric_count AS other_count,
           other_count = 0 AS converted, min(number) AS min_value, max(number) AS max_value
    FROM (SELECT DISTINCT *, {parse_number("value")} AS number
          FROM {unpivot("form_requests", "request_id", _FORM_TEXT_COLUMNS, "VARCHAR")})
    GROUP BY name"""
