"""Shared SQL fragments for the DuckDB reference queries.

These reimplement each rule in simple SQL, with no regard for scalability. They deliberately import
nothing from the Spark code, so that a bug there cannot carry over into the expected results.
"""

from collections.abc import Callable, Iterable

NUMERIC_FEATURES = """frequency monetarytotal monetaryavg customertenure uniqueproducts age webvisits pageviews cartadds
              returnratio""".split()
NOMINAL_FEATURES = "gender region channel".split()
ORDINAL_FEATURES = "agecategory basketsizecategory preferredtimeofday productdiversity weekendpreference".split()
CATEGORICAL_FEATURES = NOMINAL_FEATURES + ORDINAL_FEATURES
DERIVED_FEATURES = "spendperday basketavg recencyratio regyear regmonth regday regweekday privateip ipver".split()
FORM_NUMERIC_COLUMNS = NUMERIC_FEATURES[:6]

CUSTOMER_COLUMNS = [
    "customerid",
    "recency",
    *NUMERIC_FEATURES,
    "surveyscore",
    "vatpercent",
    *CATEGORICAL_FEATURES,
    *"""newsletter registrationdate lastloginip agentnote accountstatus churnrisk customertenuredays customertype
        favoriteseason loyaltylevel preferredmonth rfmsegment satisfaction spendingcat supporttickets
        closedcases churn""".split(),
]
CUSTOMER_NUMERIC_COLUMNS = [
    "recency",
    *NUMERIC_FEATURES,
    *"surveyscore vatpercent customertenuredays preferredmonth satisfaction supporttickets closedcases".split(),
]
CUSTOMER_DOUBLE_COLUMNS = (
    "monetarytotal monetaryavg returnratio surveyscore vatpercent".split()
)
COHORT_NUMERIC_COLUMNS = """frequency monetarytotal monetaryavg customertenure uniqueproducts age webvisits returnratio
                    spendperday recencyratio regyear regmonth regday regweekday privateip ipver""".split()
MODEL_NUMERIC_COLUMNS = [
    name for name in COHORT_NUMERIC_COLUMNS if name != "recencyratio"
]

# Target leakage rules, as regular expressions matched against lowercase names.
LEAK_WORDS = (
    "churn|risk|accountstatus|customertype|perdu|closed|loyaltylevel|rfmsegment|spendingcat|satisfaction"
    "|supportticket"
)
LEAK_NAMES = "customerid|recency|favoriteseason|customertenuredays|preferredmonth"
PREPARATION_LEAK_PATTERN = f"'{LEAK_WORDS}|^({LEAK_NAMES})$'"
TRAINING_LEAK_PATTERN = f"'{LEAK_WORDS}|{LEAK_NAMES}'"


def render_per_column(
    columns: Iterable[str], template: str | Callable[[str], str], separator: str = ", "
) -> str:
    """Render the template for each column and join the results. In a string template, ``@`` is the column name."""
    return separator.join(
        template(name) if callable(template) else template.replace("@", name)
        for name in columns
    )


def unpivot(
    source: str, id_columns: str, columns: Iterable[str], sql_type: str = "DOUBLE"
) -> str:
    """Unpivot ``columns`` to long format: ``id_columns`` plus ``place`` (column index), ``name`` and ``value``."""
    structs = [
        f"{{place: {index}, name: '{name}', value: {name}::{sql_type}}}"
        for index, name in enumerate(columns)
    ]
    return f"(SELECT {id_columns}, unnest([{', '.join(structs)}], recursive := true) FROM {source})"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def clean_and_deduplicate(table: str, double_columns: Iterable[str]) -> str:
    return f"(SELECT DISTINCT * REPLACE ({render_per_column(double_columns, finite_or_null('@') + ' AS @')}) FROM {table})"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, ' *'))"


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def round_half_even(expr: str, decimals: int) -> str:
    return f"(round_even(round({expr} * 1e{decimals}, 8), 0) / 1e{decimals})::DOUBLE"


def risk_band(probability: str) -> str:
    return f"""CASE WHEN {probability} >= 0.75 THEN 'Critical' WHEN {probability} >= 0.5 THEN 'High'
                    WHEN {probability} >= 0.25 THEN 'Medium' WHEN {probability} >= 0 THEN 'Low' END"""


def correlation_agg(x: str, y: str) -> str:
    """Build a correlation aggregate that is NULL if either column is constant. Expects rows where both are non-null."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def with_registration_date(source: str, date_column: str) -> str:
    """Parse ``date_column`` and append the result as ``registered_on``."""

    def try_make_date(year: str, month: str, day: str) -> str:
        year, month, day = (f"TRY_CAST({part} AS INT)" for part in (year, month, day))
        return f"try(make_date(nullif({year}, 0), {month}, {day}))"

    return rf"""(
        SELECT * EXCLUDE (iso, slashed, full_year),
               coalesce({try_make_date("iso.y", "iso.m", "iso.d")},
                        {try_make_date("full_year", "slashed.b", "slashed.a")},
                        {try_make_date("full_year", "slashed.a", "slashed.b")}) AS registered_on
        FROM (SELECT *,
                regexp_extract({date_column}, '^ *(\d{{4}})-(\d\d)-(\d\d) *$', ['y', 'm', 'd']) AS iso,
                regexp_extract({date_column}, '^ *(\d\d?)/(\d\d?)/(\d\d|\d{{4}}) *$', ['a', 'b', 'y']) AS slashed,
                TRY_CAST(slashed['y'] AS INT) + CASE WHEN length(slashed['y']) = 4 THEN 0
                    WHEN slashed['y'] >= '69' THEN 1900 ELSE 2000 END AS full_year
              FROM {source}))"""


def with_derived_features(source: str, date_column: str) -> str:
    """Append all derived features and drop the raw date and IP address columns."""
    private_prefixes = [
        "10.",
        "192.168.",
        *[f"172.{octet}." for octet in range(16, 32)],
    ]
    return rf"""(
        SELECT * EXCLUDE ({date_column}, registered_on, lastloginip, address),
               {finite_or_null("monetarytotal / nullif(recency::DOUBLE + 1, 0)")} AS spendperday,
               {finite_or_null("monetarytotal / nullif(frequency, 0)")} AS basketavg,
               recency / nullif(customertenure, 0) AS recencyratio,
               year(registered_on)::INT AS regyear, month(registered_on)::INT AS regmonth,
               day(registered_on)::INT AS regday, (isodow(registered_on) - 1)::INT AS regweekday,
               ({render_per_column(private_prefixes, "starts_with(address, '@')", " OR ")})::INT AS privateip,
               CASE WHEN regexp_full_match(address, '\p{{Nd}}+\.\p{{Nd}}+\.\p{{Nd}}+\.\p{{Nd}}+') THEN 4
                    WHEN contains(address, ':') THEN 6 WHEN address IS NOT NULL THEN 0 END AS ipver
        FROM (SELECT *, regexp_replace(lastloginip, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS address
              FROM {with_registration_date(source, date_column)}))"""


def encode_features(
    source: str,
    key: str,
    numeric_columns: list[str],
    categorical_columns: list[str],
    absent: str = "NULL",
) -> str:
    """Apply the saved encoder to a table with only the given inputs, returning ``id, feature, slot, value``.

    ``absent`` is a SQL expression naming one additional input column to treat as absent for each row.
    """
    return f"""(
        SELECT id, feature, slot,
               CASE WHEN source_column NOT IN ({render_per_column([*numeric_columns, *categorical_columns], "'@'")}) THEN 0
                    WHEN source_column = absent THEN 0
                    WHEN kind = 'remainder' THEN coalesce(number, 0)
                    WHEN kind = 'onehot' THEN coalesce(text = categories[1], false)::INT
                    ELSE coalesce(list_position(categories, text), 0) - 1 END::DOUBLE AS value
        FROM (SELECT {key} AS id, {absent} AS absent, saved_encoder.*,
                     CASE source_column {render_per_column(numeric_columns, "WHEN '@' THEN @::DOUBLE", " ")} END AS number,
                     CASE source_column {render_per_column(categorical_columns, "WHEN '@' THEN @", " ")} END AS text
              FROM {source}, saved_encoder))"""


def with_churn_probability(
    source: str,
    key: str,
    numeric_columns: list[str],
    categorical_columns: list[str],
    absent: str = "NULL",
) -> str:
    """Append ``p``, the churn probability computed by traversing every tree of the saved forest."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (FROM {source}),
        cells AS MATERIALIZED {encode_features("inputs", key, numeric_columns, categorical_columns, absent)},
        nodes AS MATERIALIZED (FROM saved_forest LEFT JOIN saved_encoder USING (feature)),
        walk(id, tree_no, node_no) AS (
            SELECT {key}, tree_no, node_no FROM inputs, nodes WHERE node_no = 0
            UNION ALL
            SELECT id, tree_no, CASE WHEN value <= threshold THEN left_no ELSE right_no END
            FROM walk LEFT JOIN nodes USING (tree_no, node_no) LEFT JOIN cells USING (id, slot)
            WHERE left_no >= 0)
        SELECT inputs.*, p FROM inputs JOIN (
            SELECT id, avg(churn_share) AS p FROM walk JOIN nodes USING (tree_no, node_no)
            WHERE left_no < 0 GROUP BY id) ON id = {key})"""


def with_nearest_segment(source: str) -> str:
    """Append the ``segment`` of the nearest saved centroid and the Euclidean ``distance`` to it."""
    value_expr = f"""coalesce(CASE source_column {render_per_column(MODEL_NUMERIC_COLUMNS, "WHEN '@' THEN @::DOUBLE", " ")} END, 0)"""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source})
        SELECT * FROM numbered JOIN (
            SELECT row_no, segment, sqrt(sum(({value_expr} - coordinate) ^ 2)) AS distance
            FROM numbered, saved_centroids GROUP BY row_no, segment
            QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, segment) = 1) USING (row_no))"""


def impute_with_knn(source: str, passthrough_columns: str) -> str:
    """Select ``passthrough_columns`` and the numeric features, imputing nulls by brute-force KNN over all customers."""
    squared_distance = render_per_column(
        NUMERIC_FEATURES, "coalesce((r.@::DOUBLE - d.@) ^ 2, 0)", " + "
    )
    shared_feature_count = render_per_column(
        NUMERIC_FEATURES, "(r.@ IS NOT NULL AND d.@ IS NOT NULL)::INT", " + "
    )
    knn_mean_template = "list_avg(min_by(@, (distance, customerid), 5) FILTER (WHERE @ IS NOT NULL)) AS @"
    return f"""(
        WITH donors AS MATERIALIZED {CUSTOMERS},
        receivers AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
        pairs AS (
            SELECT row_no, d.customerid, {render_per_column(NUMERIC_FEATURES, "d.@")}, ({squared_distance}) / ({shared_feature_count}) AS distance
            FROM receivers r, donors d WHERE ({render_per_column(NUMERIC_FEATURES, "r.@ IS NULL", " OR ")}) AND {shared_feature_count} > 0),
        fills AS (SELECT row_no, {render_per_column(NUMERIC_FEATURES, knn_mean_template)} FROM pairs GROUP BY row_no)
        SELECT {passthrough_columns}, {render_per_column(NUMERIC_FEATURES, "coalesce(r.@::DOUBLE, fills.@, (SELECT avg(@) FROM donors)) AS @")}
        FROM receivers r LEFT JOIN fills USING (row_no))"""


CUSTOMERS = clean_and_deduplicate("retail_customers", CUSTOMER_DOUBLE_COLUMNS)
NEW_CUSTOMERS = clean_and_deduplicate("new_customers", CUSTOMER_DOUBLE_COLUMNS[:3])
DERIVED_CUSTOMERS = with_derived_features(CUSTOMERS, "registrationdate")
DERIVED_NEW_CUSTOMERS = with_derived_features(NEW_CUSTOMERS, "registdate")

BOTH_SPLITS = """(
    SELECT 'train' AS split, * FROM cohort_train UNION ALL BY NAME SELECT 'test' AS split, * FROM cohort_test)"""
SCORED_HOLDOUT = with_churn_probability(
    "cohort_test", "customerid", MODEL_NUMERIC_COLUMNS, CATEGORICAL_FEATURES
)

MODE_IMPUTED_CATEGORIES = render_per_column(
    CATEGORICAL_FEATURES,
    """coalesce(@, (SELECT known.@ FROM retail_customers known WHERE known.@ IS NOT NULL
                    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS @""",
)

REQUESTS = f"""(
    SELECT DISTINCT request_id, customerid, submitted_at, gender, region,
           CASE WHEN {blank("frequency")} OR {blank("monetarytotal")} THEN 'missing_field'
                WHEN {render_per_column(FORM_NUMERIC_COLUMNS, f"(NOT {blank('@')} AND {parse_number('@')} IS NULL)", " OR ")}
                THEN 'bad_number' ELSE 'ok' END AS status,
           {render_per_column(FORM_NUMERIC_COLUMNS, parse_number("@") + " AS @")}
    FROM form_requests)"""
SCORED_REQUESTS = f"""(
    SELECT * REPLACE (CASE WHEN status = 'ok' THEN p END AS p)
    FROM {with_churn_probability(REQUESTS, "request_id", FORM_NUMERIC_COLUMNS, ["gender", "region"])})"""

RISK_BANDS = "(VALUES ('Low'), ('Medium'), ('High'), ('Critical')) AS risks(risk)"
SEGMENTS = """(VALUES
    (0, 'Champions', 'Frequent buyers, high value', '#22c55e'),
    (1, 'Loyal', 'Regular customers, good retention', '#3b82f6'),
    (2, 'Potential', 'Active but not yet consistent', '#f59e0b'),
    (3, 'Dormant', 'Inactive, high churn risk', '#ef4444')) AS segments(segment, segment_name, description, color)"""
