"""Small input tables of edge-case values. All names, links and malformed files here are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendlens.schema import FILE_FIELDS, HEADER_ALIASES, LEDGER_FIELDS, MONEY_FIELDS
from tests.helpers import build_arrow_table, frame

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FIELD_TYPES = {"mp_id": _ID, **dict.fromkeys(MONEY_FIELDS, pa.decimal128(12, 2))}
_RECORD_FIELDS = [(name, _FIELD_TYPES.get(name, _TEXT)) for name in LEDGER_FIELDS]
_RAW_MONEY_COLUMNS = """
    office_budget office_maximum_budget_available office_spend subtotal_of_office_running_costs remaining_office_budget
    staffing_budget staffing_maximum_budget_available staffing_spend remaining_staffing_budget
    winding_up_budget wind_up_maximum_budget_available winding_up_spend wind_up_spend
    remaining_winding_up_budget remaining_wind_up_budget
    accommodation_budget accommodation_maximum_budget_available accommodation_spend remaining_accommodation_budget
    start_up_maximum_budget_available start_up_spend remaining_start_up_budget
    travel_and_subsistence_uncapped travel_and_subsistence_spend travel_and_subsistence_maximum_budget_available
    other_costs_uncapped other_costs_spend other_costs_maximum_budget_available
    subtotal_of_other_parliamentary_costs overall_total_spend_for_this_financial_year
""".split()
_THRESHOLD_COLUMNS = """
    high_utilisation_pct low_staffing_utilisation_pct material_spend_threshold_gbp z_score_cutoff
    high_travel_spend_percentile high_uncapped_spend_percentile
""".split()

_NAMES = [
    None,
    "",
    " ",
    "Ada Quill",
    "ADA QUILL",
    "Ada Quil",
    "Ada Qiull",
    "Zoë Ærn",
    "Zoe Ærn",
    "𝒜 Bo",
    "ｚ",
    "O'Dell",
]
_CONSTITUENCIES = [None, "", *(f"Seat {letter}" for letter in "ABCDEFGHIJKLMNOPQRST")]
_YEARS = [
    None,
    "",
    "ALL",
    "unknown",
    "99_00",
    *(f"{year}_{year + 1}" for year in range(19, 25) for _ in range(3)),
]
_REASONS = [
    None,
    None,
    None,
    "",
    "Standard",
    "Non-London",
    'a "b",\\\r\nc\r',
    " LONDON ",
    "N/A",
    "null",
    "\\N",
]
_URLS = [
    None,
    "no scheme",
    "https://one.example",
    "https://one.example/d?year=23_24",
    "https://two.example/d?YEAR=22_23&year=2_3&fiscalyear=21_225",
    "file:///d?next=https://one.example/",
]
_PATHS = [None, "", "a.csv", "run_01_02/x_24_25.csv", "x_2019_20.csv"]
MONEY_TEXTS = [
    *(
        "£1,234.50",
        "$12.50",
        "0",
        "12.345",
        "12.3449",
        "1,2,3",
        ".5",
        ",.5",
        "1e3",
        "7.",
        "see 2019-20",
        "a, £5",
    ),
    *(
        "(£250.00)",
        "-£250.00",
        "£-5.00",
        "(£5) note",
        "(see note 3)",
        "\N{MINUS SIGN}4",
        "-0",
        "\t(\n9 )\N{EM SPACE}",
    ),
    *(
        "",
        " ",
        "-",
        "tbc",
        "N/A",
        " n/a\N{NO-BREAK SPACE}",
        "UNCAPPED",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ),
    *("999999999999999.994", "999999999999999.995", "9" * 60, "0" * 60 + "3"),
]
_RAW_TEXTS = {
    "mp_s_name": [
        *_NAMES,
        "\tAda  Quill\n",
        "\N{NO-BREAK SPACE}Bo\N{IDEOGRAPHIC SPACE}",
    ],
    "pid": [None, "7", " 007 "],
    "previous_constituency": [None, " Old "],
    "constituency_since_5_july_2024": [None, None, " ", "New\n"],
    "constituency": [None, "Seat A"],
    "reason_for_budget_set": _REASONS,
    "reason_for_budget_set_1": [None, "London"],
    **{name: MONEY_TEXTS + [None] * 25 for name in _RAW_MONEY_COLUMNS},
    "financial_year": [None, None, None, "", "unknown", "2024/25"],
    "notes": [None, "free\ntext"],
    "source_url": _URLS,
    "source_file": _PATHS,
}

SCHEMAS = {
    "index_pages": pa.schema(
        [("page_id", _ID), ("base_url", _TEXT), ("fetched_at", _TIME), ("html", _TEXT)]
    ),
    "fetched_files": pa.schema(
        [
            ("file_id", _ID),
            ("source_url", _TEXT),
            ("fetched_at", _TIME),
            ("http_status", pa.int32()),
            ("body", _TEXT),
        ]
    ),
    "header_aliases": pa.schema([("header_key", _TEXT), ("field_name", _TEXT)]),
    "raw_returns": pa.schema(
        [("return_id", _ID), *((name, _TEXT) for name in _RAW_TEXTS)]
    ),
    "spend_ledger": pa.schema(
        [("row_id", _ID), *_RECORD_FIELDS, ("published_at", _TIME)]
    ),
    "restatements": pa.schema(
        [
            ("change_id", _ID),
            ("row_id", _ID),
            ("change_type", _TEXT),
            ("issued_at", _TIME),
            *_RECORD_FIELDS,
        ]
    ),
    "profile_requests": pa.schema(
        [
            ("request_id", _ID),
            ("mp_name", _TEXT),
            ("review_window", _TEXT),
            ("requested_at", _TIME),
        ]
    ),
    "review_outcomes": pa.schema(
        [
            ("review_id", _ID),
            ("row_id", _ID),
            ("reviewed_at", _TIME),
            ("follow_up", pa.bool_()),
        ]
    ),
    "threshold_sets": pa.schema(
        [
            ("set_name", _TEXT),
            *((name, pa.float64()) for name in _THRESHOLD_COLUMNS),
            ("high_risk_flag_count", pa.int32()),
        ]
    ),
}


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick from a small set of timestamps so that ties are common. The earliest is the last microsecond of a Sunday."""
    return datetime(2024, 3, 31, 23, 59, 59, 999_999) + timedelta(
        rng.choice([0, 3, 7, 400]), 0, rng.randrange(2)
    )


def _random_record(rng: random.Random) -> dict:
    def random_amount(field: str) -> float | None:
        typical = (
            [10_000, 20_000, 20_000]
            if field.endswith("budget")
            else [4_000, 19_000, 30_000]
        )
        if rng.random() < 0.002:
            return rng.choice([9_999_999_999.99, -9_999_999_999.99])
        return rng.choice(
            [
                None,
                None,
                0,
                0.01,
                -0.01,
                -500,
                *typical,
                *(rng.randrange(4_000_000) / 100 for _ in "ab"),
            ]
        )

    populated_fields = rng.choice([MONEY_FIELDS] * 8 + [(), MONEY_FIELDS[:6]])
    return {
        "mp_id": rng.choice([None, None, rng.randrange(400)]),
        "mp_name": rng.choice(
            ["Name withheld", rng.choice(_NAMES), f"Member {rng.randrange(25)}"]
        ),
        "constituency": rng.choice(_CONSTITUENCIES + _CONSTITUENCIES[2:3] * 10),
        "previous_constituency": (
            rng.choice(_CONSTITUENCIES) if rng.random() < 0.1 else None
        ),
        "financial_year": rng.choice(_YEARS),
        **{field: random_amount(field) for field in populated_fields},
        "office_budget_reason": rng.choice(_REASONS),
        "staffing_budget_reason": rng.choice(_REASONS) if rng.random() < 0.1 else None,
        "source_url": rng.choice(_URLS),
        "source_file": rng.choice(_PATHS),
    }


def _random_csv_body(rng: random.Random) -> str:
    headers = rng.choices(
        [
            *(
                "MP's name",
                "MP'S NAME",
                "Constituency",
                "Previous constituency",
                "Financial year",
                "Office budget",
            ),
            *(
                "Office spend",
                "Office spend",
                "Office spend.1",
                "Subtotal of office running costs",
                "Ofice spend",
            ),
            *(
                "Staffing budget",
                "Staffing spend",
                "Travel and subsistence (uncapped)",
                "Reason for budget set",
            ),
            *(
                '"Notes, if any"',
                "",
                "source_url",
                "Start\N{BYTE ORDER MARK}up spend",
                "pie",
            ),
        ],
        k=rng.randint(1, 12),
    )
    cells = [
        "",
        " ",
        "N/A",
        '"null"',
        '""',
        "Ada",
        "London",
        "12",
        "95",
        '"£1,200.50"',
        '"a ""b""\r\nc"d"',
        'e"\\',
    ]
    records = [
        ",".join(rng.choices(cells, k=rng.choice([len(headers)] * 4 + [1])))
        for _ in range(rng.randrange(6))
    ]
    lines = [
        ",".join(headers),
        *records,
        *records[:1],
        rng.choice(["", "", "", "", " \t", '"open', "," * 12]),
    ]
    return rng.choice(["", "\n", "\N{BYTE ORDER MARK}" * 2]) + rng.choice(
        ["\n", "\r\n", "\r"]
    ).join(lines)


def _random_publication_tables(rng: random.Random) -> dict[str, list]:
    years = [
        "23_24",
        "24_25",
        "24_25&lang=en",
        "19%2F20",
        "",
        "%zz+x",
        "*",
        "22_23#year=00_01",
    ]
    sites = ["https://one.example", "https://two.example"]
    urls = [f"{site}/d?type=totalSpend&year={year}" for site in sites for year in years]
    bodies = [
        None,
        "",
        "\N{BYTE ORDER MARK} \n",
        *(_random_csv_body(rng) for _ in range(30)),
    ]
    fetches = [
        (
            file_id,
            rng.choice(urls[1:]),
            _random_timestamp(rng),
            rng.choice([200] * 8 + [404, None]),
            rng.choice(bodies),
        )
        for file_id in range(60)
    ]
    republished = [
        (100 + file_id, url, fetched_at, 200, f"{body}\n12")
        for file_id, url, fetched_at, _, body in fetches[:10]
    ]
    anchors = "".join(
        f'<a href="x/../d?type=totalSpend&amp;year={year}">file</a>'
        for year in years[:-1]
    )
    pages = [
        None,
        "",
        anchors,
        anchors * 2,
        f"<A HREF={urls[-1]}><!-- <a href='?type=totalSpend'> --><a href='",
    ]
    return {
        "index_pages": [
            (page_id, sites[page_id % 2], _random_timestamp(rng), html)
            for page_id, html in enumerate(pages)
        ],
        "fetched_files": fetches + republished,
        "header_aliases": list(
            ({field: field for field in FILE_FIELDS} | HEADER_ALIASES).items()
        ),
    }


def generate_edge_case_rows(seed: int = 0, size: int = 300) -> dict[str, list]:
    """Generate rows for every input table, with about `size` records in the ledger."""
    rng = random.Random(seed)

    def nullable_timestamp() -> datetime | None:
        return _random_timestamp(rng) if rng.random() < 0.9 else None

    records = [_random_record(rng) for _ in range(size)]
    records += records[: size // 20]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-size, 2 * size), len(records))]
    referenced_ids = [
        *[None, 10**9, 10**9 + 1] * (1 + size // 30),
        *ids,
        *ids[:1] * (size // 2),
    ]
    change_types = ["upsert"] * 12 + ["withdraw"] * 4 + ["UPSERT", None]
    changes = [
        {
            "change_id": change_id,
            "row_id": rng.choice(referenced_ids),
            "change_type": rng.choice(change_types),
        }
        | {
            "issued_at": nullable_timestamp(),
            **rng.choice([_random_record(rng), rng.choice(records)]),
        }
        for change_id in range(size // 2)
    ]
    requests = [
        (
            request_id,
            rng.choice([*_NAMES, "Name withheld", "Nobody"]),
            rng.choice([*_YEARS, "all"]),
            nullable_timestamp(),
        )
        for request_id in range(size // 3)
    ]
    nan = float("nan")
    return _random_publication_tables(rng) | {
        "raw_returns": [
            (return_id, *map(rng.choice, _RAW_TEXTS.values()))
            for return_id in range(size // 2)
        ],
        "spend_ledger": [
            {"row_id": row_id, **record, "published_at": nullable_timestamp()}
            for row_id, record in zip(ids, records)
        ],
        "restatements": rng.sample(
            changes + changes[::4], len(changes) + len(changes[::4])
        ),
        "profile_requests": requests + requests[::5],
        "review_outcomes": [
            (
                review_id,
                rng.choice(referenced_ids),
                nullable_timestamp(),
                rng.choice([True, False, False, None]),
            )
            for review_id in range(size)
        ],
        "threshold_sets": [
            ("usual", 95.0, 40.0, 10_000.0, 2.0, 0.95, 0.95, 3),
            ("", 50.0, 95.0, 0.0, 1.0, 0.5, 1.0, 1),
            ("everything", -1e300, float("inf"), -1e300, 0.0, 0.0, -1.0, 0),
            ("nothing", nan, nan, nan, nan, nan, 1.5, 7),
        ],
    }


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return frame(spark, SCHEMAS[name], rows)


def make_ledger(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a ledger DataFrame with `row_id` starting at 1. Unspecified fields are null."""
    rows = [
        {"row_id": row_id, **record} for row_id, record in enumerate(records, start=1)
    ]
    return table(spark, "spend_ledger", rows)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each input table as two Parquet files to exercise multi-partition reads. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            arrow_table = build_arrow_table(tables.get(name, [])[part::2], schema)
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)
