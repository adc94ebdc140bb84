"""Small synthetic versions of all input tables, populated with edge cases for testing."""

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from quotemill import schemas
from tests.support import create_arrow_table, make_quote, make_yearly_quotes

_EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 5000.0]
_EDGE_CASE_VALUES = {
    "ticker": [None, "", " w1 ", "é", "\U0001f4c8", "￮", "#A", "A'B"],
    "date": [
        None,
        datetime.date(1969, 12, 31),
        datetime.date(2000, 2, 29),
        datetime.date(2031, 1, 1),
    ],
    "open": _EDGE_CASE_PRICES,
    "close": _EDGE_CASE_PRICES,
    "low": _EDGE_CASE_PRICES,
    "high": _EDGE_CASE_PRICES,
    "volume": [None, 0, -1, 2**40],
    "exchange": [None, "", "OTC"],
    "name": [
        None,
        "",
        " padded ",
        'say "hi"; twice',
        '"',
        "back\\slash\ttab",
        "N/A",
        "株, S.A.",
        "\\",
        "x" * 3000,
    ],
    "sector": [None, "", " ", "tech"],
    "industry": [None, "", "A;B"],
}
_MALFORMED_FIELDS = (
    *(
        "n.a.",
        "$12.50",
        "NaN",
        "Infinity",
        "1e999",
        "1.25e+01",
        "12d",
        "0x1p3",
        " 5",
        "5 ",
        "+.5",
        "7.",
        ".",
        "٣",
    ),
    *(
        "12k",
        "350.5",
        "+7",
        "9" * 20,
        "9" * 39,
        '"8"',
        '""',
        "2010-02-30",
        "2010/01/04",
        "2010-1-4",
        "2010-01-04T",
    ),
)


def _generate_random_walks(rng: random.Random) -> list[dict]:
    """Generate random-walk quotes from shared market returns, with noise low enough that some stocks correlate."""
    start = datetime.date(2009, 11, 2)
    dates = [start + datetime.timedelta(days) for days in range(0, 2600, 5)]
    market_returns = [rng.gauss(0, 0.02) for _ in dates]
    rows = []
    for ticker_index in range(14):
        company = {
            "sector": ["TECH", "FOOD", "FUEL", "BANK"][ticker_index % 4],
            "exchange": ["NYSE", "NASDAQ"][ticker_index % 2],
        }
        price = rng.uniform(5, 80)
        noise_stddev = rng.choice([0.002, 0.01, 0.04])
        for date, market_return in zip(dates, market_returns, strict=True):
            price *= math.exp(market_return + rng.gauss(0, noise_stddev))
            close = round(price * 64) / 64
            volume = rng.randrange(1, 10**6)
            if rng.random() < 0.9 and not (ticker_index == 3 and date.year == 2012):
                rows.append(
                    make_quote(
                        f"W{ticker_index}",
                        date,
                        close,
                        low=close - 1,
                        high=close + 1,
                        volume=volume,
                        **company,
                    )
                )
    return rows + [make_quote("FLAT", date, 10.0) for date in dates]


def _generate_quotes(rng: random.Random) -> list[dict]:
    rows = _generate_random_walks(rng)
    for ticker_index in range(40):
        changes = {
            year: rng.choice([0.0, 0.03125, 0.75, -12.5])
            for year in range(1998, 2008)
            if rng.random() < 0.9
        }
        rows += make_yearly_quotes(
            f"T{ticker_index}",
            changes,
            name=rng.choice([None, "Same Name", f"Name {ticker_index}"]),
        )
    for row in rng.sample(rows, 900):
        column = rng.choice(list(_EDGE_CASE_VALUES))
        rows.append(row | {column: rng.choice(_EDGE_CASE_VALUES[column])})
    rows.append(
        make_quote("ZERO", "2005-01-03", 0.0, industry="VOID", volume=None, open=None)
    )
    rows.append(dict.fromkeys(schemas.QUOTES.names))
    rows += [make_quote("HOT", "2010-06-01", 20.0)] * 500 + rng.sample(rows, 200)
    rows += [
        make_quote("HOT", "2010-01-04", 19 + venue / 256, volume=venue)
        for venue in range(500)
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, prices: list[dict]) -> list[dict]:
    messages = []
    for feed_id, row in enumerate(rng.choices(prices, k=1500)):
        trade_date = row["date"] or datetime.date(2012, 1, 1)
        delay = datetime.timedelta(
            days=rng.choice([-1, 0, 0, 1, 2, 400]), hours=rng.choice([0, 13, 23])
        )
        correction = {"close": rng.choice([row["close"], rng.randrange(1, 9000) / 64])}
        correction["date"] = row["date"] and trade_date + datetime.timedelta(
            rng.choice([0, 0, 1])
        )
        sent_at = datetime.datetime.combine(trade_date, datetime.time()) + delay
        messages.append(row | correction | {"feed_id": feed_id, "sent_at": sent_at})
    messages += rng.choices(messages, k=200)
    rng.shuffle(messages)
    return messages


def _format_csv_field(value, separator: str) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if separator in text or '"' in text
        else text
    )


def _generate_raw_lines(
    rng: random.Random, rows: list[dict], columns: list[str], separator: str
) -> list[dict]:
    """Generate raw line records for three CSV files, two of which contain deliberately malformed lines."""
    header = separator.join(columns)
    records = [
        [_format_csv_field(row[column], separator) for column in columns]
        for row in rows
    ]
    malformed_lines = [header, "", " \t", "# remark", separator * (len(columns) - 1)]
    for fields in rng.choices(records, k=400):
        field_index, line = rng.randrange(len(columns)), separator.join(fields)
        malformed_lines.append(
            separator.join(
                [
                    *fields[:field_index],
                    rng.choice(_MALFORMED_FIELDS),
                    *fields[field_index + 1 :],
                ]
            )
        )
        malformed_lines.append(
            rng.choice(
                [
                    line + "\r",
                    f" {line} ",
                    line + separator,
                    separator.join(fields[:field_index]),
                ]
            )
        )
    files = {
        "first.csv": [header, *map(separator.join, records[::2])],
        "second.csv": [header, *map(separator.join, records[1::2]), *malformed_lines],
        "only junk.csv": [header, "junk"],
    }
    numbered_lines = enumerate(
        (name, line) for name, lines in files.items() for line in lines
    )
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in numbered_lines
    ]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    quotes = _generate_quotes(rng)
    adjustments = [1] * 30 + [0.5, 0.75]
    prices = [
        row | {"adj_close": row["close"] and row["close"] * rng.choice(adjustments)}
        for row in quotes
    ]
    companies = list(
        {
            row["ticker"]: row for row in quotes if row["ticker"] not in (None, "W1")
        }.values()
    )
    companies.append(make_quote("UNPRICED", None, None))
    return {
        "quotes": [
            *quotes,
            make_quote(
                "BREAKS",
                "2001-01-01",
                0.1 + 0.2,
                name="one\ntwo\r\nthree\rfour",
                industry="a\rb",
            ),
        ],
        "prices": prices,
        "companies": companies,
        "price_feed": _generate_feed(rng, prices),
        "quote_lines": _generate_raw_lines(rng, quotes, schemas.QUOTES.names, ";"),
        "price_lines": _generate_raw_lines(rng, prices, schemas.PRICES.names, ","),
        "company_lines": _generate_raw_lines(
            rng, companies, schemas.COMPANIES.names, ","
        )[: len(companies) + 40],
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> str:
    """Write each table as a directory of Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in schemas.TABLES.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                create_arrow_table(rows, schema),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)
