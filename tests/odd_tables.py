"""Build a copy of the small tables with edge-case rows added. All added values are synthetic test data."""

import itertools
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    "",
    " ",
    "NA",
    "uk",
    "UK ",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f4e6",
    "it's",
    'a "b", c',
    "back\\slash\\",
    "`tick`.dot",
    "${env:HOME}",
    "100%_",
    "CLOSED shop",
    "two\nlines",
    "\ttab\t",
    "#hash",
]
DATES = [
    "29/02/2000",
    "29/02/1900",
    "31/12/68",
    "1/1/69",
    "13/13/2010",
    "12/31/0001",
    "0000-01-01",
    "1/1/0000",
    "2011-4-3",
    "03/04/201",
    "03/04/2011\n",
    "\t03/04/2011",
    "\uff103/04/2011",
    "10/10/1582",
    "9999-12-31",
    "",
    "2011-04-03 10:00",
    "0/5/2011",
    "2/30/2011",
    "1/1/00",
]
ADDRESSES = [
    "",
    "10.x",
    "\u00a010.1.1.1\u2003",
    "172.15.0.1",
    "172.31.9",
    "172.32.0.1",
    "\u0661.\u0662.\u0663.\u0664",
    "1.2.3.4\n",
    "1.2.3.4.5",
    "::ffff:10.0.0.1",
    "x\n10.0.0.1",
    "192.168",
]
TYPED_NUMBERS = [
    " 7 ",
    "+.5",
    "5.",
    "1e3",
    "1e999",
    "0x1p3",
    "7d",
    "7\n",
    "\t7",
    "NaN",
    "Infinity",
    ".",
    "-0",
    "  ",
    "1 2",
    None,
]
EXPORT_LINES = [
    "",
    ",",
    "1,2",
    '2," 41.0 ",4.1e1,"1,5",1e400,41.5,99999999999999999999,-0.0,N/A,"NA", NA,0x10,1e-3,+20',
    '3,5,2,10,5,9,1,30,7,8,9,0,,20," F ","a ""b"", c",back\\,\\N,#x,"",\u00e9,Mixed,Yes, 1/2/03 ,10.0.0.1',
    "#4" + "," * 38 + "1.0",
    "5" + "," * 38 + "2",
    "6" + "," * 39,
    "7" + "," * 41,
    '8,"' + "," * 50 + '"',
]


def _make_row_variants(template: dict, count: int, **choices: list) -> list[dict]:
    """Return ``count`` copies of the template row, cycling each named column through its choices."""
    cycles = {
        name: itertools.cycle(values)
        for name, values in choices.items()
        if name in template
    }
    return [
        template | {name: next(cycle) for name, cycle in cycles.items()}
        for _ in range(count)
    ]


def _make_raw_customer_rows(rows: list[dict]) -> list[dict]:
    edge_case_rows = _make_row_variants(
        rows[0],
        42,
        recency=[-1, 0, 3, None],
        frequency=[0, 2, None],
        monetarytotal=[nan, inf, -inf, -0.0, 0.0, 1e9 / 3, 64.0],
        customertenure=[0, None, 8, -4, 16],
        gender=TEXTS,
        channel=TEXTS[::-1],
        agecategory=[None, "", "25-34"],
        agentnote=[*TEXTS, "cr\rlf\r\n", '"', '""', '\\"', ","],
        registrationdate=DATES,
        registdate=DATES,
        lastloginip=ADDRESSES,
        churn=[0, 1, None, 2, -1],
    )
    return (
        edge_case_rows
        + [dict.fromkeys(rows[0])]
        + _make_row_variants(rows[1], len(rows) // 2, age=[None])
    )


def _make_cohort_rows(rows: list[dict]) -> list[dict]:
    texts = TEXTS[3 : 3 + len(rows) // 5]
    monetary_totals = [-0.0, 1e5 / 3]
    edge_case_rows = _make_row_variants(
        rows[0],
        20,
        channel=texts,
        region=texts[::-1],
        agecategory=texts[:3],
        monetarytotal=monetary_totals,
    )
    return edge_case_rows + _make_row_variants(rows[1], len(rows) // 2)


def _make_post_rows(rows: list[dict]) -> list[dict]:
    template = rows[0] | {"frequency": "3", "monetarytotal": "120.50"}
    timestamps = [
        datetime(2025, 3, 30, 2, 30),
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2025, 3, 30, 2, 30),
    ]
    return [
        *_make_row_variants(
            template,
            len(TYPED_NUMBERS),
            frequency=TYPED_NUMBERS,
            submitted_at=timestamps,
        ),
        *_make_row_variants(
            template,
            len(TYPED_NUMBERS),
            age=TYPED_NUMBERS,
            customerid=[None, -5, rows[1]["customerid"]],
        ),
        *_make_row_variants(template, len(TEXTS), gender=[None, *TEXTS], region=TEXTS),
        *[row | {"customerid": rows[2]["customerid"]} for row in rows[::2]],
    ]


def _make_export_rows(rows: list[dict]) -> list[dict]:
    next_line_no = max(row["line_no"] for row in rows) + 1
    lines = EXPORT_LINES + [rows[1]["line"]] * (len(rows) // 2)
    return [
        rows[0] | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, next_line_no)
    ]


EDGE_CASE_ROW_BUILDERS = {
    "retail_customers": _make_raw_customer_rows,
    "new_customers": _make_raw_customer_rows,
    "cohort_train": _make_cohort_rows,
    "cohort_test": _make_cohort_rows,
    "form_requests": _make_post_rows,
    "retail_csv": _make_export_rows,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in (
        *EDGE_CASE_ROW_BUILDERS,
        "saved_encoder",
        "saved_forest",
        "saved_centroids",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows, key_column = table.to_pylist(), table.column_names[0]
        if name in EDGE_CASE_ROW_BUILDERS:
            new_keys = itertools.count(max(row[key_column] for row in rows) + 1)
            rows += [
                row | {key_column: next(new_keys)}
                for row in EDGE_CASE_ROW_BUILDERS[name](rows)
            ]
        if name in ("new_customers", "form_requests"):
            rows += rows[::3]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema),
            target_dir / f"{name}.parquet",
        )
