"""Test parsing of delimited lines. All malformed input in this file is synthetic."""

import csv
import datetime
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill import schemas
from quotemill.sources import delimited, inference
from tests.support import parse_date, create_df, collect_tuples

VALID_LINE = "AAA;9;10;8;11;100;2010-01-04;NYSE;Alpha, Inc.;TECH;CHIPS"


def create_lines_df(spark, lines, file_name="quotes.csv"):
    rows = [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines)
    ]
    return create_df(spark, rows, schemas.LINES)


def validate_quote_lines(spark, lines):
    return (
        delimited.validate_lines(create_lines_df(spark, lines), delimited.QUOTE_LAYOUT)
        .orderBy("line_id")
        .collect()
    )


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = {
        VALID_LINE: None,
        f" \t{VALID_LINE}\x0b\r": None,
        VALID_LINE.replace(";9;", ";;"): None,
        " \r": "blank",
        "ticker;open": "header",
        "ticker": "field_count",
        VALID_LINE + ";": "field_count",
        VALID_LINE.replace(";10;", ";;").replace(";9;", ";x;"): "missing_value",
        VALID_LINE.replace("AAA", '""'): "missing_value",
        VALID_LINE.replace(";9;", ";1e999;").replace("01-04", "02-30"): "bad_number",
        VALID_LINE.replace(";100;", f";{2**63};"): "bad_number",
        VALID_LINE.replace(";100;", f";{-(2**63)};"): None,
        VALID_LINE.replace("2010-01-04", "2010-02-29"): "bad_date",
        VALID_LINE.replace("2010", "0000"): "bad_date",
    }
    assert {row.line: row.reason for row in validate_quote_lines(spark, cases)} == cases


def test_oversized_and_malformed_lines_do_not_fail_the_job(spark):
    long_name = VALID_LINE.replace("Alpha, Inc.", '"' + 'x"";' * 100_000 + '"')
    concatenated = ";".join([VALID_LINE] * 5_000)
    unclosed_quote = 'AAA;"' + "1;" * 50_000
    rows = validate_quote_lines(
        spark,
        [long_name, concatenated, ";" * 100_000, unclosed_quote, '"' * 50_001, "\x00"],
    )
    assert [row.reason for row in rows] == [None] + ["field_count"] * 5
    assert rows[0].name == 'x";' * 100_000
    untyped_df = delimited.parse_untyped_rows(
        create_lines_df(spark, [concatenated]), delimited.QUOTE_LAYOUT
    )
    assert collect_tuples(untyped_df) == [tuple(VALID_LINE.split(";"))]


def test_column_pruning_does_not_change_valid_row_count(spark):
    df = delimited.parse_typed_rows(
        create_lines_df(spark, [VALID_LINE, VALID_LINE.replace(";9;", ";x;"), "AAA;1"]),
        delimited.QUOTE_LAYOUT,
    )
    assert df.count() == len(df.collect()) == len(df.select("ticker").collect()) == 1


def reference_parse_line(line: str) -> tuple | None:
    """Parse a quote line in pure Python, returning None if it is invalid."""
    fields = [
        field or None
        for field in next(
            csv.reader([line.strip(" \t\n\x0b\x0c\r")], delimiter=";"), []
        )
    ]
    if len(fields) != 11 or None in (fields[0], fields[2], fields[6]):
        return None
    patterns = [r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"] * 4 + [
        r"[+-]?\d+",
        r"\d{4}-\d\d-\d\d",
    ]
    if not all(
        text is None or re.fullmatch(p, text, re.ASCII)
        for p, text in zip(patterns, fields[1:7], strict=True)
    ):
        return None
    prices = [text and float(text) for text in fields[1:5]]
    volume = fields[5] and int(fields[5])
    try:
        date = datetime.date.fromisoformat(fields[6])
    except ValueError:
        return None
    in_range = (
        all(math.isfinite(price or 0) for price in prices)
        and -(2**63) <= (volume or 0) < 2**63
    )
    return (fields[0], *prices, volume, date, *fields[7:]) if in_range else None


@st.composite
def altered_lines(draw) -> str:
    fields = VALID_LINE.split(";")
    for index in draw(st.lists(st.integers(0, 10), min_size=1, max_size=2)):
        alphabet = (
            "0123456789.+-eEdx "
            if 1 <= index <= 6
            else 'ab ;,"\\#\t\x00é株\U0001f4c8\u2028\x85'
        )
        text = draw(st.text(alphabet, max_size=6))
        should_quote = ";" in text or '"' in text or draw(st.booleans())
        fields[index] = '"' + text.replace('"', '""') + '"' if should_quote else text
    return ";".join(fields)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(altered_lines(), min_size=120, max_size=120))
def test_parser_matches_python_reference(spark, texts):
    rows = validate_quote_lines(spark, texts)
    parsed = [
        None if row.reason else tuple(row[name] for name in schemas.QUOTES.names)
        for row in rows
    ]
    assert list(zip(texts, parsed, strict=True)) == [
        (text, reference_parse_line(text)) for text in texts
    ]


def test_null_marker_in_company_attributes_is_parsed_as_null(spark):
    lines = [
        "ticker,exchange,name,sector,industry",
        'N/A,NYSE,"A, ""B""",N/A,n/a',
        ",NYSE,Nameless,,",
        "A,B",
    ]
    df = delimited.parse_typed_rows(
        create_lines_df(spark, lines), delimited.COMPANY_LAYOUT
    )
    assert collect_tuples(df) == [("N/A", "NYSE", 'A, "B"', None, "n/a")]


def test_schema_is_inferred_per_file(spark):
    wide_line = f"7;1.5;{2**31};{'9' * 20};NaN;12k;2010-01-04;;x;2010-02-30;{'9' * 39}"
    lines_df = create_lines_df(spark, [VALID_LINE], "plain.csv").union(
        create_lines_df(spark, [wide_line, "too;short"], "wide.csv")
    )
    plain_df = inference.parse_with_inferred_types(
        lines_df, delimited.QUOTE_LAYOUT, "plain.csv"
    )
    assert collect_tuples(plain_df) == [
        (
            "AAA",
            9,
            10,
            8,
            11,
            100,
            parse_date("2010-01-04"),
            "NYSE",
            "Alpha, Inc.",
            "TECH",
            "CHIPS",
        )
    ]
    dtypes = dict(
        inference.parse_with_inferred_types(
            lines_df, delimited.QUOTE_LAYOUT, "wide.csv"
        ).dtypes
    )
    assert list(dtypes) == schemas.QUOTES.names
    assert (
        " ".join(dtypes.values())
        == "int double bigint decimal(38,0) double string date string string string double"
    )
