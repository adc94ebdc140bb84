"""Strict parsing of delimited text. Spark's casts alone would accept `12d`, `NaN` or `2010-1-4`.

These functions take column names and build each expression from one SQL string, because a reader
needs dozens of them and every Column operation is a call into the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv

_ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
# CSV options that escape quotes inside a field by doubling them and treat backslashes as literals.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's CSV parser fails above this field count, so extra fields are dropped from long lines before parsing.
_MAX_FIELDS = 20_480

# Restricting input to these characters makes a cast accept only plain decimal numbers. Java matches
# explicitly listed character classes faster than ranges.
INTEGER = r"^[+-]?+[0123456789]++\z"
NUMBER_CHARACTERS = r"^[0123456789.eE+-]++\z"
ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def _escape_characters(characters: str) -> str:
    """Convert characters to Unicode escapes, which are valid in both SQL strings and regular expressions."""
    return "".join(f"\\u{ord(character):04x}" for character in characters)


def strip_line(line: str) -> Column:
    """Strip leading and trailing ASCII whitespace. Most lines have none and skip the slow trim."""
    needs_trim = " OR ".join(
        [
            f"{line} < '!'",
            *(
                f"endswith({line}, '{_escape_characters(char)}')"
                for char in _ASCII_WHITE_SPACE
            ),
        ]
    )
    return expr(
        f"if({needs_trim}, btrim({line}, '{_escape_characters(_ASCII_WHITE_SPACE)}'), {line})"
    )


def split_fields(line: str, field_names: Sequence[str], separator: str) -> Column:
    """Split a line into a struct of named string fields, honouring double quotes. Empty fields are null.

    The corrupt-record field `misshapen` is non-null if the line has more or fewer fields than `field_names`.
    """
    escaped_sep = _escape_characters(separator)
    leading_fields_pattern = rf'^((?:(?>"[^"]*+(?:""[^"]*+)*+"(?={escaped_sep})|[^{escaped_sep}]*+){escaped_sep}){{{len(field_names)}}})(?s:.*)'
    truncate_sql = f"regexp_replace({line}, r'{leading_fields_pattern}', '$1')"
    bounded_line = expr(
        f"if(octet_length({line}) < {_MAX_FIELDS}, {line}, {truncate_sql})"
    )
    schema = ", ".join(f"{name} string" for name in (*field_names, "misshapen"))
    return from_csv(
        bounded_line,
        schema,
        {"sep": separator, "columnNameOfCorruptRecord": "misshapen", **DOUBLED_QUOTES},
    )


def parse_number(text: str) -> Column:
    """Parse a decimal number with optional sign and exponent. Returns null if invalid and infinity on overflow."""
    return expr(
        f"if({text} RLIKE r'{NUMBER_CHARACTERS}', try_cast({text} AS double), NULL)"
    )


def parse_long(text: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Returns null if invalid."""
    return expr(f"if({text} RLIKE r'{INTEGER}', try_cast({text} AS long), NULL)")


def parse_date(text: str) -> Column:
    """Parse a calendar date in yyyy-MM-dd format. Returns null if invalid."""
    return expr(f"if({text} RLIKE r'{ISO_DATE}', try_cast({text} AS date), NULL)")
