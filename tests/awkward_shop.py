"""A small retail dataset covering the edge cases that the jobs must handle.

All rows, including the malformed CSV lines and JSON documents, are synthetic test data.
"""

import datetime
import json
import math
import random
from decimal import Decimal
from pathlib import Path

from demandcast.sources.schemas import INPUT_TABLES
from tests.helpers import day, write_parquet

FIRST_DAY = datetime.date(2023, 8, 1)
N_DAYS = 190
NOON = datetime.time(12)

# Names that differ only in case, whitespace or Unicode normalization, plus edge cases for CSV, SQL and sorting.
REGULAR_SERIES = [
    "Fones & Acessórios 0",
    "Café",
    "Café",
    "café",
    "Café ",
    ' a,b "c" \\',
    "two\nlines",
    "",
    "Todas",
    "cat_cat_x",
    "🎁 gifts",
    "Ｋit",
]
DEPARTMENTS = [
    "Áudio & Vídeo",
    "Pet.Shop",
    "pet.shop",
    "Livros, Jogos",
    "cat_avulsos",
    None,
]

CSV_LINES = [
    "﻿ds,series,units,avg_price,revenue",
    "2024-04-01,Tea,3,2.5,7.50",
    "2024-04-01,Tea,3,2.5,7.50",
    '"2024-04-02","say ""hi"", \\ ","-4","",""',
    "2024-04-03, padded ,,,",
    "2024-02-29,Tea,999999999999999,999999999999999.99,-999999999999999.99",
    '2024-04-04,"' + 'long "" ' * 3000 + '",007,-0,0.1',
    "",
    None,
    " ",
    "ds,series,units,avg_price,revenue",
    "2024-04-01;Tea;3;2.5;7.50",
    "2024-04-01,Tea,3,2.5",
    "2024-04-01,Tea,3,2,5,7.50",
    '2024-04-01,Tea,3,2.5,"7.50',
    '2024-04-01,Te"a,3,2.5,7.50',
    '2024-04-01,"Tea"s,3,2.5,7.50',
    "01/04/2024,Tea,3,2.5,7.50",
    "2023-02-29,Tea,3,2.5,7.50",
    "2024-4-1,,x,2.5,7.50",
    "0000-01-01,Tea,3,2.5,7.50",
    "2024-04-01,,x,2.5,7.50",
    '2024-04-01,"",3,2.5,7.50',
    "2024-04-01,Tea,+3,2.5,7.50",
    "2024-04-01,Tea, 3,2.5,7.50",
    "2024-04-01,Tea,3.0,2.5,7.50",
    "2024-04-01,Tea,٣,2.5,7.50",
    "2024-04-01,Tea,1000000000000000,2.5,7.50",
    "2024-04-01,Tea,3,NaN,7.50",
    '2024-04-01,Tea,3,"2,5",7.50',
    "2024-04-01,Tea,3,2.5,7.505",
    "2024-04-01,Tea,3,2.5,7.50\r",
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    sales = _daily_sales(rng)
    series_names = sorted({row[1] for row in sales})
    return {
        "daily_sales": _with_duplicates(rng, sales),
        "sales_revisions": _with_duplicates(rng, _revisions(rng)),
        "sales_file_lines": [
            *[
                (name, line_no, text)
                for name in ("a.csv", "A.csv")
                for line_no, text in enumerate(CSV_LINES, 1)
            ],
            ("empty.csv", 1, None),
            ("headless.csv", 1, CSV_LINES[1]),
        ],
        "order_lines": _with_duplicates(rng, _order_lines(rng)),
        "forecasts": _forecasts(rng),
        "model_scores": _with_duplicates(rng, _scores(rng)),
        "model_runs": _runs(),
        "series_params": _series_params(rng, series_names),
        "month_factors": [
            (month, 0.0 if month == 9 else 0.7 + month / 20)
            for month in range(1, 14)
            if month != 10
        ],
        "weekday_factors": [
            (dow, math.inf if dow == 2 else 0.9 + dow / 20) for dow in range(6)
        ],
        "event_factors": [(11, 4, 2.8), (12, 5, 0.5), (1, 1, -1.0), (2, 9, 3.0)],
        "feature_labels": [
            ("lag_1d", "Yesterday"),
            ("LAG_2D", "Other case"),
            ("lag_3d", None),
        ],
        "lineitem": _shipments(rng),
        "part": [
            (1, "B", "big"),
            (2, "B", "small"),
            (3, "b", "big"),
            (4, None, "big"),
            (5, "C", "unshipped"),
        ],
        "stock_levels": _with_duplicates(rng, _stock_levels(rng, series_names)),
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables not in ``rows_by_table`` are empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates and shuffle the rows. One row is repeated to about a third of the table to simulate skew."""
    rows = rows + rng.sample(rows, len(rows) // 20) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _maybe_corrupt(rng: random.Random, value, *edge_values, share: float = 0.1):
    return rng.choice([None, *edge_values]) if rng.random() < share else value


def _at_noon(offset: int) -> datetime.datetime:
    return datetime.datetime.combine(day(offset, FIRST_DAY), NOON)


def _daily_sales(rng: random.Random) -> list[tuple]:
    units = {
        name: {
            t: (10 + 7 * n) * (4 + t % 7) // 7 + rng.randint(-3, 3)
            for t in range(n, N_DAYS)
            if rng.random() > 0.02
        }
        for n, name in enumerate(REGULAR_SERIES)
    }
    units["constant"] = {t: 7 for t in range(N_DAYS)}
    units["one change"] = {t: 8 if t == 150 else 7 for t in range(N_DAYS)}
    units["one day"] = {100: 5}
    units["35 days"] = {t: t % 4 for t in range(140, 175)}
    units["36 days"] = {t: t % 5 for t in range(140, 176)}
    units["no units"] = dict.fromkeys(range(50))
    units["returns"] = {t: rng.randint(-4, 2) for t in range(N_DAYS)}
    units["spike"] = {
        t: 5_000_000_000 if t == 120 else rng.randint(0, 2) for t in range(N_DAYS)
    }
    units["sold out"] = {
        t: 0 if t > 60 else rng.randint(900, 999) for t in range(N_DAYS)
    }
    rows = []
    for name, history in units.items():
        error_rate = 0.006 if name in REGULAR_SERIES else 0
        for t, units_sold in history.items():
            revenue = Decimal("2.55") * (units_sold or 0) + rng.choice(
                [0, 0, 0, Decimal("0.01")]
            )
            price = _maybe_corrupt(rng, 2.55, math.nan, math.inf, share=4 * error_rate)
            rows.append(
                (
                    day(t, FIRST_DAY),
                    name,
                    _maybe_corrupt(rng, units_sold, share=error_rate),
                    price,
                    _maybe_corrupt(rng, revenue, share=error_rate),
                )
            )
    return rows


def _revisions(rng: random.Random) -> list[tuple]:
    day_offsets = [-3, 20, 21, 150, 151, 152, N_DAYS - 1, N_DAYS, N_DAYS + 2]
    rows = [
        (
            revision_id,
            _at_noon(200 + rng.randint(0, 2)),
            _maybe_corrupt(rng, day(rng.choice(day_offsets), FIRST_DAY)),
            _maybe_corrupt(
                rng, rng.choice([*REGULAR_SERIES[:3], "", "35 days", "brand new"])
            ),
            _maybe_corrupt(rng, rng.randint(-1, 50)),
            _maybe_corrupt(rng, 3.0),
            _maybe_corrupt(rng, Decimal(rng.randint(0, 9999)) / 100),
        )
        for revision_id in rng.sample(range(1000), 90)
    ]
    return [
        *rows,
        (
            2000,
            _at_noon(200),
            day(60, FIRST_DAY),
            "constant",
            9,
            2.55,
            Decimal("22.95"),
        ),
    ]


def _order_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for line_id in range(900):
        sold_at = _at_noon(rng.randint(90, N_DAYS))
        midnight = datetime.datetime.combine(sold_at.date(), datetime.time())
        delay = datetime.timedelta(
            days=rng.choice([0, 1, 1, 3, 5, 9, 20]), microseconds=-rng.randint(0, 1)
        )
        rows.append(
            (
                line_id,
                line_id // 2,
                sold_at,
                midnight + delay,
                _maybe_corrupt(rng, rng.choice([1, 1, 1, 2, 3, 4, 7_000_000_001])),
                _maybe_corrupt(
                    rng, rng.choice([REGULAR_SERIES[0]] * 5 + REGULAR_SERIES)
                ),
                _maybe_corrupt(rng, rng.randint(-2, 4)),
                _maybe_corrupt(rng, Decimal(rng.randint(1, 40)) / 4),
                _maybe_corrupt(rng, None, "ring twice,\nplease"),
            )
        )
    return rows


def _forecasts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            day(t, FIRST_DAY),
            name,
            *[
                _maybe_corrupt(rng, rng.randint(18, 24), 0, -3, 400, share=0.04)
                for _ in range(3)
            ],
        )
        for name in [*REGULAR_SERIES, "constant", "never sold"]
        for t in range(148, N_DAYS)
        if rng.random() > 0.05
    ]
    last_day = day(N_DAYS - 1, FIRST_DAY)
    ties = [
        (last_day, f"tie {pred}", 2000, pred, pred)
        for pred in (2001, 2003, 2100, 2101, 2103, 1899, 1900)
    ]
    return [
        *rows,
        *ties,
        (last_day, "all null", None, None, None),
        (last_day, "zero", 0, 1, 1),
    ]


def _scores(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            _at_noon(run_offset),
            day(t, FIRST_DAY),
            name,
            *[
                _maybe_corrupt(
                    rng, rng.randint(-6, 80) / 2, math.nan, math.inf, -math.inf
                )
                for _ in range(2)
            ],
        )
        for run_id, run_offset in ((3, 30), (1, 40), (2, 40))
        for name in [*REGULAR_SERIES[:8], "returns", "no units", "never sold"]
        for t in range(run_offset - 2, run_offset + 15)
    ]


def _runs() -> list[tuple]:
    metrics = {"mae": 1.5, "rmse": 2, "mape": None, "r2": -1e-3}
    full_metadata = {
        "features": ["lag_1d", "cat_Bebês"],
        "target": "units",
        "train_start": "2022-02-05",
        "train_end": "2023-12-31",
        "test_start": "2024-01-01",
        "test_end": "2024-03-31",
        "n_train": 3000,
        "n_test": 400,
        "metrics_gb": metrics,
        "metrics_rf": {**metrics, "mae": 2.25},
        "metrics_ensemble": metrics,
        "top_features": [
            {"feature": f"lag_{k}d", "importance": None if k == 4 else 1 / (k + 2)}
            for k in range(1, 16)
        ],
    }
    documents = [
        json.dumps(
            {
                "Target": "other case",
                "top_features": [],
                "metrics_gb": None,
                "remark": [1],
            }
        ),
        json.dumps({}),
        json.dumps({"top_features": None, "features": None}),
        json.dumps(full_metadata, ensure_ascii=False),
        "\n " + json.dumps({**full_metadata, "n_test": 401}, indent=2) + "\n",
        json.dumps(full_metadata)[:-20],
        json.dumps(full_metadata) + " trailing",
        json.dumps([full_metadata]),
        "{'target': 'single quotes'}",
        "null",
        "",
        None,
    ]
    return [
        (run_id, _at_noon(min(run_id, 3)), text)
        for run_id, text in enumerate(documents)
    ]


def _series_params(rng: random.Random, series_names: list[str]) -> list[tuple]:
    return [
        (
            name,
            DEPARTMENTS[n % len(DEPARTMENTS)],
            None if n == 3 else 1 + (n % 4 == 0),
            _maybe_corrupt(rng, 10.0 + n, math.nan, -5.0, share=0.2),
            _maybe_corrupt(rng, 2.55, math.inf, share=0.2),
            _maybe_corrupt(rng, 0.0003, -0.002, share=0.2),
        )
        for n, name in enumerate([*series_names, "planned only"])
        if name != "café"
    ]


def _shipments(rng: random.Random) -> list[tuple]:
    return [
        (
            _maybe_corrupt(rng, rng.choice([1, 2, 3, 4, 9])),
            _maybe_corrupt(rng, float(rng.randint(1, 9)), math.nan, math.inf),
            _maybe_corrupt(rng, rng.random() * 100, math.nan),
            _maybe_corrupt(rng, _at_noon(rng.randint(0, 40))),
        )
        for _ in range(150)
    ]


def _stock_levels(rng: random.Random, series_names: list[str]) -> list[tuple]:
    return [
        (
            day(t, FIRST_DAY),
            name,
            _maybe_corrupt(rng, rng.choice([-2, 0, 0, 30, 200, 9000])),
            _maybe_corrupt(rng, rng.randint(-5, 60)),
        )
        for n, name in enumerate([*series_names, "stocked only"])
        for t in range(3 * n - 10, N_DAYS + 10)
        if name != "Café" and rng.random() > 0.2 and t % 60 > 8
    ]
