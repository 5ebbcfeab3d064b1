"""Generate a small synthetic dataset covering the edge cases allowed in the input tables."""

import itertools
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.queries.correlations import TARGET_SERIES
from quotemill.queries.shared_sql import WIDE_COLUMNS
from quotemill.sources.tables import SCHEMAS
from tests.support import INF, NAN

START, DAYS = date(2023, 11, 20), 330

# Synthetic cell values, including deliberately malformed ones.
EDGE_CASE_DATES = [
    "2/30/2024",
    "13/1/2024",
    "1/2/24",
    " 1/2/2024",
    "1/2/0000",
    "2024-01-02",
    "１/2/2024",
    "Date",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *(
        "1,234.50",
        "12.5K",
        ".5M",
        "5.B",
        "-1.5T",
        "12abcK",
        "2e3K",
        "1e3",
        "+1.5",
        "-0.52%",
        "0",
        "-0",
        "5.",
        "1,K%",
    ),
    *(
        "NaN",
        "-nan",
        "INF",
        "-Infinity",
        "+1.5K",
        "1.5k",
        "7d",
        "0x1p4",
        " 7",
        "K",
        "-",
        "%",
        "１２",
        'a"b',
        "",
        None,
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    prices_by_series = _generate_series(rng)
    tables = {
        "saved_panel": _generate_saved_panel(rng, prices_by_series),
        "series_catalog": _generate_catalog(list(prices_by_series)),
        "wide_panels": _generate_wide_panels(rng, list(prices_by_series.values())),
        "quote_updates": _generate_updates(rng),
        "intraday_quotes": _generate_intraday_quotes(rng),
        "quote_lines": _generate_quote_lines(rng),
        "export_files": _generate_export_files(rng),
        "feature_settings": _generate_settings(),
        "export_lists": _generate_file_lists(),
        "quote_batches": _generate_batches(rng),
    }
    wide_ddl = "panel_id BIGINT, quote_date DATE, " + ", ".join(
        f"{column} DOUBLE" for column in WIDE_COLUMNS
    )
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, wide_ddl)))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _maybe_corrupt(rng, value, probability=0.1):
    return (
        rng.choice([None, None, None, NAN, INF, -INF, 0.0, -value])
        if rng.random() < probability
        else value
    )


def _generate_series(rng) -> dict[str, list]:
    market_returns = np.array(
        [rng.gauss(0, 0.04 if 100 < day < 180 else 0.01) for day in range(DAYS)]
    )

    def simulate_prices(noise_std=0.005, base_price=100.0):
        return (
            (
                base_price
                * np.exp(
                    np.cumsum(
                        market_returns
                        + [rng.gauss(0, noise_std) for _ in market_returns]
                    )
                )
            )
            .round(3)
            .tolist()
        )

    return {
        TARGET_SERIES: [
            None if day % 7 > 4 else price
            for day, price in enumerate(simulate_prices())
        ],
        "Gold": simulate_prices(),
        "gold": simulate_prices(),
        "Zinc_ma_20d `x` 5%20": simulate_prices(noise_std=0.03),
        "Été 市場": [None] * 200 + simulate_prices()[200:],
        "\U0001f33e": simulate_prices()[:90] + [None] * (DAYS - 90),
        "\uffee it's": [_maybe_corrupt(rng, price) for price in simulate_prices()],
        "Large": [3e7 + price for price in simulate_prices()],
        "Constant": [0.1] * DAYS,
        "One step": [0.1] * 150 + [0.3] * (DAYS - 150),
        "Negative": simulate_prices(base_price=-5.0),
        "Infinite": simulate_prices()[:40] + [INF] + simulate_prices()[41:],
        "One quote": [None] * 50 + [7.0] + [None] * (DAYS - 51),
        "No quote": [None] * DAYS,
        "One row": [3.0],
        "Missing rows": simulate_prices(),
    }


def _generate_saved_panel(rng, prices_by_series):
    for name, prices in prices_by_series.items():
        for day, price in enumerate(prices):
            if name != "Missing rows" or rng.random() < 0.7:
                volume = (
                    None
                    if price is None or name == "Gold"
                    else _maybe_corrupt(rng, rng.lognormvariate(9, 1), 0.02)
                )
                low = None if rng.random() < 0.05 else price
                yield name, START + timedelta(day), price, price, price, low, volume


def _generate_catalog(series_names):
    markets = ["A/B: 5%"] * 4 + [
        "..",
        "..",
        "a/b: 5%",
        "a/b: 5%",
        "Flat",
        "Flat",
        "C",
        "C",
        "D",
        "Empty",
        "E",
        "C",
    ]
    commodities = itertools.cycle(
        ["cocoa", "gold", "Gold", "zinc", "wheat", "corn", "gas"]
    )
    catalog_rows = [
        row for row in zip(series_names, markets, commodities) if row[0] != "One quote"
    ]
    return [*catalog_rows, ("Never saved", "C", "sugar"), ("Nor this", "F", "sugar")]


def _generate_wide_panels(rng, columns):
    for panel_id, num_days in ((-1, 1), (2**40, 2), (3, 60), (4, 260)):
        sampled_columns = rng.sample(
            [column for column in columns if len(column) == DAYS], len(WIDE_COLUMNS)
        )
        for day in range(num_days):
            yield panel_id, START + timedelta(day), *(
                column[day] for column in sampled_columns
            )
    for day in range(30):
        yield 5, START + timedelta(2 * day), *(
            _maybe_corrupt(rng, rng.random(), 0.6 * (day > 2)) for _ in WIDE_COLUMNS
        )


def _generate_updates(rng):
    for update_id in range(300):
        name = rng.choice(
            [TARGET_SERIES, TARGET_SERIES, "gold", "No quote", "Missing rows", "New"]
        )
        quote_date = (
            None
            if rng.random() < 0.05
            else START + timedelta(rng.choice([-3, 100, *range(DAYS - 5, DAYS + 30)]))
        )
        fields = (
            [None] * 5
            if rng.random() < 0.1
            else [_maybe_corrupt(rng, rng.uniform(90, 110)) for _ in range(5)]
        )
        row = (
            update_id,
            name,
            quote_date,
            datetime(2025, 1, rng.randint(1, 3)),
            *fields,
        )
        yield from [row] * rng.choice([1, 1, 3])
    yield 300, "Undated", None, datetime(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0
    yield 301, "Blank", START + timedelta(DAYS + 40), datetime(
        2025, 1, 1
    ), None, None, None, None, None


def _generate_intraday_quotes(rng):
    for quote_id in range(-20, 2500):
        name = rng.choice(
            [TARGET_SERIES] * 12
            + ["gold", "\uffee it's", "No quote", "Unsaved", "Constant", "Mute"]
        )
        offset = timedelta(
            minutes=rng.randrange(0, 3 * 1440, 15),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        timestamp = datetime(2024, 3, 9) + offset
        target_price = None if rng.random() < 0.2 else 1e9 + rng.random() * 100
        price = {TARGET_SERIES: target_price, "Constant": 0.1, "Mute": None}.get(
            name, _maybe_corrupt(rng, rng.uniform(9, 11))
        )
        volume = _maybe_corrupt(rng, float(rng.randint(1, 4)))
        yield from [
            (quote_id, name, timestamp, timestamp, price, volume)
        ] * rng.randint(1, 2)


def _generate_cells(rng) -> list:
    date_template = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.1
        else rng.choice(["12/{}/2023", "01/{:02}/2024", "1/{}/2024"])
    )
    numbers = (
        (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else f"{rng.uniform(1, 2e3):,.2f}"
        )
        for _ in range(6)
    )
    return [date_template and date_template.format(rng.randint(1, 28)), *numbers]


def _generate_quote_lines(rng):
    for name, (year_offset, file_name) in itertools.product(
        ["Gold", "gold", "É_ma_"], enumerate(["b.csv", "B.csv", "é.csv", "a"])
    ):
        for line_no in range(1, 40):
            yield from [
                (
                    name,
                    file_name,
                    line_no,
                    datetime(2022 + year_offset, 1, 1),
                    *_generate_cells(rng),
                )
            ] * rng.randint(1, 2)
    yield "Undated", "a.csv", 1, datetime(
        2023, 12, 31, 23, 59
    ), "1/2/2024\n", "1\n", "1\nK", "1K\n", None, None, None


def _generate_export_files(rng):
    default_header = ["Date", "Price", "Open", "High", "Low", "Vol.", "Change %"]

    def generate_csv(header, line_ending="\n", bom="", always_quote=False):
        def format_row(cells):
            cells = [cell or "" for cell in cells]
            quoted = ['"' + cell.replace('"', '""') + '"' for cell in cells]
            return ",".join(
                q if always_quote or set(c) & set(',"') else c
                for c, q in zip(cells, quoted)
            )

        extra_columns = {"Note": 'see "x", C:\\', "Open Int.": "12.5"}
        records = [
            dict(zip(default_header, _generate_cells(rng))) | extra_columns
            for _ in range(30)
        ]
        row_lengths = [0, 2, *[len(header)] * 8, len(header) + 1]
        rows = [
            [*map(record.get, header), "surplus"][: rng.choice(row_lengths)]
            for record in records
        ]
        return (
            bom
            + line_ending.join(map(format_row, [header, *rows]))
            + rng.choice(["", line_ending])
        )

    duplicate_csv = generate_csv(default_header, "\r\n", "\ufeff", always_quote=True)
    files = {
        "Gold/a.csv": duplicate_csv,
        "Gold/a - Copy.csv": duplicate_csv,
        "Gold/B.CSV": generate_csv(default_header[::-1], "\r\n"),
        "gold/a.csv": duplicate_csv,
        "A+B 5%20 #[1] {x}/é 市+%41.csv": generate_csv(
            ["Note", "Price", "Date", "Open Int.", "Other"], bom="\ufeff"
        ),
        "key=value/a.csv": generate_csv(default_header[:4]),
        "Header only/a.csv": "Date,Price\r\n\r\n",
        "Rejected/empty.csv": "",
        "Rejected/late.csv": "\nDate,Price\n1/2/2024,1\n",
        "Rejected/page.csv": "<html>\n1/2/2024,1\n",
        "Gold/notes.txt": generate_csv(default_header),
        "Gold/old.csv/a.csv": generate_csv(default_header),
        "root.csv": generate_csv(default_header),
        "Gold/_old.csv": generate_csv(default_header),
        "_Tin/.a.csv": generate_csv(default_header),
        "Extras/a.csv": "Date,price,Lots,,Lots,Mixed,Blank,Late\n1/3/2024,NaN,4,9,x,1\n1/5/2024,2,,9,x,2",
        "Extras/b.csv": 'Late,Date,Lots,Mixed\n7,1/5/2024,6,3\n,soon,1e3,"1,000"',
    }
    return [(path, datetime(2024, 2, 1), text) for path, text in files.items()]


def _generate_file_lists():
    paths_by_series = {
        "Gold": [
            "root.csv",
            None,
            "Gold/notes.txt",
            "root.csv",
            "Gold/old.csv",
            "Gold/_old.csv",
            "Rejected/page.csv",
        ],
        "gold": [
            "Gold//a.csv",
            "Gold/b.csv",
            "Gold/../root.csv",
            "root.csv/a",
            "",
            "key=value/a.csv",
            "root.csv",
        ],
        "Nothing": ["Header only/a.csv", "Rejected/empty.csv", "gone.csv"],
    }
    return [
        (name, 7 * index - 9, path)
        for name, paths in paths_by_series.items()
        for index, path in enumerate(paths)
    ]


def _generate_batches(rng):
    for update_id, name, quote_date, issued_at, *fields in _generate_updates(rng):
        for batch_no in rng.sample([1, 3, 5], rng.randint(1, 2)):
            yield update_id, batch_no, name, quote_date, issued_at, *fields
    yield -1, 2, "Undated", None, datetime(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0
    for batch_no, quote_date in (
        (1, 0),
        (3, 200),
        (5, 90),
    ):  # Dates are given as day offsets from START.
        yield -2, batch_no, "Halted", START + timedelta(quote_date), datetime(
            2025, 1, 1
        ), float(quote_date), None, 1.0, 1.0, 1.0


def _generate_settings():
    ewma_options = itertools.product(
        [{"alpha": 1.0}, {"span": 3.0}, {"half_life": 40.0}],
        [None, False],
        [None, True],
    )
    window_configs = (1, 1), (9, 3), (3, 4), (3, None)
    settings = [
        *(
            {"stage": "fill", "fill_method": name}
            for name in ("ffill", "bfill", "linear", "None", "Linear", None)
        ),
        *(
            {"stage": "moving_average", "window_size": n, "min_samples": m}
            for n, m in window_configs
        ),
        *(
            {"stage": "ewma", **decay, "adjust": adjust, "ignore_nulls": ignore_nulls}
            for decay, adjust, ignore_nulls in ewma_options
        ),
        *(
            {"stage": "ewma", "alpha": alpha, "min_samples": min_samples}
            for alpha, min_samples in ((0.3, 0), (0.3, 7), (NAN, 1))
        ),
        *(
            {"stage": "rolling", "window_size": 4, "stat_names": s}
            for s in (None, [], ["std", "std"], ["std", None])
        ),
        {"stage": "rolling", "window_size": 2**31 - 1, "stat_names": ["var"]},
        {"stage": "unknown"},
    ]
    return [
        setting | {"setting_id": 2**33 - index}
        for index, setting in enumerate(settings)
    ]
