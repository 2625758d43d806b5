"""Small synthetic input tables for tests. Many of the text values are deliberately malformed."""

from __future__ import annotations

import calendar
import datetime
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pricetide.functions.dates import MONTH_NAMES
from pricetide.plans.index_series import INDEX_KEYS
from pricetide.sources.tables import MONTH_PRICE_COLUMNS, SCHEMAS, SECTOR_MEASURES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NULL_AND_NON_FINITE_VALUES = [None, None, math.nan, math.inf, -math.inf]
_EDGE_CASE_NUMBERS = [
    "NA",
    "-",
    "",
    None,
    "7d",
    "9f",
    "nan",
    "Infinity",
    "1e999",
    "0x1p3",
    "1.2.3",
    "١٢",
    "1 2",
    "5\x00",
    ".",
]
_EDGE_CASE_NUMBERS += [" 101.5\t", "+1.02e2", ".5", "99.", "0", "-3.5\n", "1,5"]
_EDGE_CASE_DATES = [
    "31-02-2020",
    "00-00-0000",
    "1-3-2020",
    " 01-03-2020",
    "01-03-2020\n",
    "2020-03-01",
    "01-01-1899",
    "",
    None,
]
_INVALID_MONTHS = [
    (None, 3),
    (2015, None),
    (2015, 0),
    (2015, 13),
    (1899, 12),
    (2200, 1),
    (-(2**31), 2**31 - 1),
]


def write_table(
    directory: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write rows to Parquet as the input table ``table_name`` and return the directory path."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        directory / (file_name or f"{table_name}.parquet"),
    )
    return str(directory)


def _months(first_year: int, last_year: int) -> list[tuple[int, int]]:
    return [
        (year, month)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]


def _assign_random_ids(
    rows: list[dict], id_column: str, rng: random.Random
) -> list[dict]:
    """Shuffle the rows in place and return copies with widely spaced IDs, some of them negative."""
    rng.shuffle(rows)
    return [row | {id_column: (i - 100) * 2**40} for i, row in enumerate(rows)]


def _random_arrival_time(rng: random.Random) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=rng.randint(-40, 8))


def make_closing_quote(feed_id: int, month: datetime.date, price: float) -> dict:
    """Build a quote that supersedes all others as the month's closing price."""
    last_day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    return {
        "quote_id": 2**62,
        "feed_id": feed_id,
        "date_text": f"{last_day:%d-%m-%Y}",
        "price_text": str(price),
    }


def cpi_facts() -> list[dict]:
    rng, rows = random.Random(1), []
    headline_baskets = [
        (group, f"{group}-Overall")
        for group in ("Consumer Food Price", "Fuel and Light", "General")
    ]
    unmatched_baskets = [
        ("General", "Fuel and Light-Overall"),
        ("GENERAL", "GENERAL-Overall"),
        (None, "x"),
        ("x", None),
    ]
    units = [
        ("National", "Combined"),
        ("National ", "Combined"),
        ("Hill", "Rural"),
        (None, None),
        ("", ""),
    ]
    series_keys = [(1, *unit, *basket) for unit in units for basket in headline_baskets]
    series_keys += [
        (economy_id, *units[0], *basket)
        for economy_id in (2, 3, 4, 9)
        for basket in headline_baskets
    ]
    series_keys += [(2, *units[0], *basket) for basket in unmatched_baskets] + [
        (5, *units[0], *headline_baskets[0])
    ]
    for key in series_keys:
        for year, month in _months(2011, 2014) + rng.sample(_INVALID_MONTHS, 2):
            for _ in range(rng.choices([0, 1, 2, 3], [1, 12, 3, 1])[0]):
                index_value = (
                    rng.choice([0.0, *_NULL_AND_NON_FINITE_VALUES])
                    if rng.random() < 0.1
                    else rng.randint(1000, 1003) / 10
                )
                inflation = (
                    rng.choice(_NULL_AND_NON_FINITE_VALUES)
                    if rng.random() < 0.3
                    else rng.randint(-10, 30) / 4
                )
                values = [
                    *key,
                    year,
                    month,
                    index_value,
                    inflation,
                    _random_arrival_time(rng),
                ]
                columns = [
                    *INDEX_KEYS,
                    "ref_year",
                    "month_code",
                    "index_value",
                    "inflation",
                    "released_at",
                ]
                rows.append(dict(zip(columns, values)))
    invalid_month_row = rows[0] | {"economy_id": 6, "month_code": 13}
    null_value_rows = [
        rows[0]
        | {"economy_id": 7, "month_code": m, "index_value": None, "inflation": None}
        for m in (1, 2, 5)
    ]
    return _assign_random_ids(
        rows + [rows[30]] * 300 + [invalid_month_row] + null_value_rows, "row_id", rng
    )


def market_quotes() -> list[dict]:
    rng, rows = random.Random(2), []
    for feed_id, quotes_per_month in {1: 14, 2: 3, 3: 2, 4: 2}.items():
        for year, month in _months(2011, 2014) * quotes_per_month:
            is_edge_case = rng.random() < 0.08
            date_text = (
                rng.choice(_EDGE_CASE_DATES)
                if is_edge_case
                else f"{rng.choice([1, 15, 28]):02}-{month:02}-{year}"
            )
            price_text = (
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < 0.15
                else f"{rng.uniform(900, 1100):,.2f}"
            )
            rows.append(
                {
                    "feed_id": feed_id,
                    "date_text": date_text,
                    "price_text": price_text,
                    "received_at": _random_arrival_time(rng),
                }
            )
    rows.append(
        {
            "feed_id": 5,
            "date_text": "29-02-2012",
            "price_text": "n/a",
            "received_at": _random_arrival_time(rng),
        }
    )
    rows = _assign_random_ids(rows, "quote_id", rng)
    return rows + rng.sample(rows, 60) + [rows[0]] * 200


def economies() -> list[dict]:
    feeds_by_economy = {
        1: (3, 1, 2),
        2: (4, 1, 2),
        3: (1, 1, 1),
        4: (None, 1, 2),
        5: (3, 1, 2),
        6: (5, 1, 2),
        8: (77, 1, 2),
    }
    return [
        dict(zip(SCHEMAS["economies"], (economy_id, *feed_ids)))
        for economy_id, feed_ids in feeds_by_economy.items()
    ]


def make_valid_series(
    series_id: int, first_year: int = 2012, last_year: int = 2025
) -> list[dict]:
    """Generate a gap-free series whose inflation is autoregressive and driven by the latest food price change."""
    rng = np.random.default_rng(series_id)
    months = _months(first_year, last_year)
    pct_changes = {
        name: rng.normal(0.3, 1.0, len(months))
        for name in ("food_index", "fuel_index", "general_index")
    }
    pct_changes |= {
        name: rng.normal(0, 4.0, len(months))
        for name in ("fx_price", "crude_price", "commodity_index")
    }
    columns = {
        name: 100 * np.cumprod(1 + changes / 100)
        for name, changes in pct_changes.items()
    }
    rates = [4.0]
    for food_change in pct_changes["food_index"]:
        rates.append(
            4 + 0.9 * (rates[-1] - 4) + 0.4 * (food_change - 0.3) + rng.normal(0, 0.1)
        )
    columns |= dict.fromkeys(
        ["general_inflation", "food_inflation", "fuel_inflation"], rates[1:]
    )
    return [
        {"series_id": series_id, "ref_year": year, "month_code": month}
        | {name: round(float(column[i]), 2) for name, column in columns.items()}
        for i, (year, month) in enumerate(months)
    ]


def monthly_series() -> list[dict]:
    def make_modified_series(
        series_id: int, indices: range | list[int], **overrides: object
    ) -> list[dict]:
        return [
            row | overrides if i in indices else row
            for i, row in enumerate(make_valid_series(series_id))
        ]

    valid_series = [
        make_valid_series(1),
        make_modified_series(2, range(168), commodity_index=100.1, fx_price=None),
        make_modified_series(3, [60, 150], crude_price=0.0),
        make_modified_series(4, range(140, 168), general_inflation=2.3),
        make_modified_series(
            5, [*range(40, 50), 120, 160], fx_price=math.nan, general_inflation=0.0
        ),
        make_valid_series(6, 2010, 2021),
        make_valid_series(7)[-85:],
    ]
    short_series = [
        make_valid_series(11)[-84:],
        make_valid_series(12)[-20:],
        make_valid_series(13)[:1],
    ]
    invalid_series = [
        make_modified_series(21, [5], month_code=13),
        make_modified_series(22, [5, 6], ref_year=None, fuel_index=None),
        make_valid_series(23) + make_valid_series(23)[:1] * 400,
        make_modified_series(24, [5, 160], food_index=math.inf),
        make_modified_series(25, range(168), crude_price=None),
        make_valid_series(26)[:50] + make_valid_series(26)[51:],
        [make_valid_series(27)[i] for i in (0, 1, 1, 3)],
        make_modified_series(28, [0], month_code=None)[:1],
    ]
    rows = [
        row for series in valid_series + short_series + invalid_series for row in series
    ]
    random.Random(3).shuffle(rows)
    return rows


def sector_panel() -> list[dict]:
    rng, rows = random.Random(4), []
    edge_case_sectors = [None, "", "rural", " Urban", 'a "b",\\c\nd']
    last_years = {
        (1, "Rural"): 2023,
        (1, "Urban"): 2023,
        (1, "Rural+Urban"): 2022,
        (2, "Urban"): 2022,
        (2, "Rural"): 2015,
    }
    for (area_id, sector), last_year in (
        last_years | {(3, sector): 2013 for sector in edge_case_sectors}
    ).items():
        missing_measures = (
            {"housing"}
            if sector == "Rural"
            else {"transport", "spices"} if area_id == 2 else set()
        )
        duplicate_months = (
            [(2016, 5)] * 150 if (area_id, sector) == (1, "Urban") else []
        )
        for year, month in _months(2013, last_year) + duplicate_months:
            name = MONTH_NAMES[month - 1]
            edge_case_names = [
                f" {name}\t",
                name.upper(),
                name[:3],
                "Marcrh",
                " Marcrh ",
                "Smarch",
                "",
                " ",
                None,
            ]
            edge_case_years = [
                f" {year}\n",
                "2O17",
                "1899",
                "02019",
                "2019.0",
                "+2019",
                "",
                None,
            ]
            row = {
                "area_id": area_id,
                "sector": sector,
                "year_text": (
                    rng.choice(edge_case_years) if rng.random() < 0.03 else str(year)
                ),
                "month_name": (
                    rng.choice(edge_case_names) if rng.random() < 0.08 else name
                ),
            }
            for measure in SECTOR_MEASURES:
                index_text = f"{100 + 5 * (year - 2013) + rng.uniform(0, 5):.1f}"
                is_missing = measure in missing_measures or sector == "rural"
                row[measure] = (
                    "NA"
                    if is_missing
                    else (
                        rng.choice(_EDGE_CASE_NUMBERS)
                        if rng.random() < 0.2
                        else index_text
                    )
                )
            rows.append(
                row | {"egg": row["egg"] if month == 7 and year % 4 == 0 else "NA"}
            )
    return _assign_random_ids(rows, "row_id", rng)


def yearly_prices() -> list[dict]:
    rng, rows = random.Random(5), []
    years_by_key = {
        (1, "crude oil"): [2013, 2013, 2014, *[2016] * 30, None, 99999],
        (1, None): [2013, 2014],
        (1, "Crude Oil"): [2013, 2015],
        (2, "crude oil"): [2014, 2015],
        (3, "crude oil"): [2013, 2014],
        (3, ""): [2013],
    }
    for (area_id, product), years in years_by_key.items():
        for year in years:
            prices = [
                (
                    rng.choice(_NULL_AND_NON_FINITE_VALUES)
                    if rng.random() < 0.2
                    else rng.uniform(40, 120)
                )
                for _ in range(12)
            ]
            monthly_prices = dict(
                zip(
                    MONTH_PRICE_COLUMNS.values(),
                    [0.0] * 12 if (area_id, year) == (3, 2013) else prices,
                )
            )
            rows.append(
                {"area_id": area_id, "product_name": product, "ref_year": year}
                | monthly_prices
            )
    return _assign_random_ids(rows, "row_id", rng)


def write_all_tables(directory: Path) -> str:
    """Write all synthetic tables to ``directory`` and return its path."""
    for build_rows in (
        cpi_facts,
        market_quotes,
        economies,
        monthly_series,
        sector_panel,
        yearly_prices,
    ):
        write_table(directory, build_rows.__name__, build_rows())
    return str(directory)
