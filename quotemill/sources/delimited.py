"""Parse and validate raw delimited lines into typed rows.

Spark's CSV reader validates only the columns a query uses, so the lines it drops vary by query.
Here validation is independent of column pruning, and malformed lines never fail a job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, startswith, when
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from quotemill import schemas
from quotemill.functions import parsing


@dataclass(frozen=True)
class FileLayout:
    """Schema and parsing options for one type of input file."""

    schema: StructType
    separator: str
    required: tuple[str, ...]
    missing_marker: str | None = None


PRICE_LAYOUT = FileLayout(schemas.PRICES, ",", required=("ticker", "close", "date"))
COMPANY_LAYOUT = FileLayout(
    schemas.COMPANIES, ",", required=("ticker",), missing_marker="N/A"
)
QUOTE_LAYOUT = FileLayout(schemas.QUOTES, ";", required=("ticker", "close", "date"))

# Maps each data type to (parser, SQL validity check for the parsed value, rejection reason).
_PARSERS = {
    DoubleType(): (parsing.parse_number, "abs({}) < double('inf')", "bad_number"),
    LongType(): (parsing.parse_long, "{} IS NOT NULL", "bad_number"),
    DateType(): (parsing.parse_date, "{} IS NOT NULL", "bad_date"),
}


def _select_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: list[str], exprs: dict[str, str]
) -> DataFrame:
    """Select `passthrough_cols` and `exprs`, wrapping the latter in a one-row generator to block predicate pushdown.

    A filter pushed down to the scan would reparse the line for each field it references.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({fields})))")


def _split_fields(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the layout's columns as strings, plus `shape`: blank, header, field_count, or null if well-formed."""
    names = layout.schema.names
    shape = (
        when(F.expr("text = ''"), "blank")
        .when(startswith("text", lit(names[0] + layout.separator)), "header")
        .when(isnotnull("fields.misshapen"), "field_count")
    )
    stripped_df = lines.withColumn("text", parsing.strip_line("line"))
    split_df = stripped_df.withColumn(
        "fields", parsing.split_fields("text", names, layout.separator)
    )
    return split_df.select(*lines.columns, shape.alias("shape"), "fields.*")


def _extract_text_fields(lines: DataFrame, layout: FileLayout) -> DataFrame:
    return _select_with_pushdown_barrier(
        _split_fields(lines, layout),
        lines.columns,
        {name: name for name in ("shape", *layout.schema.names)},
    )


def parse_complete_records(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse non-header lines with the expected field count into string columns."""
    return _extract_text_fields(lines, layout).filter("shape IS NULL").drop("shape")


def parse_untyped_rows(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse every record into string columns. Extra fields are ignored and missing fields are null."""
    return (
        _extract_text_fields(lines, layout)
        .filter("shape IS NULL OR shape = 'field_count'")
        .select(*layout.schema.names)
    )


def validate_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the layout's typed columns and a rejection `reason`, which is null for valid lines."""
    parsed_cols = {}
    exprs = {name: name for name in layout.schema.names}
    rejection_cases = [
        f"WHEN {name} IS NULL THEN 'missing_value'" for name in layout.required
    ]
    for field in layout.schema:
        name, typed_name = field.name, f"typed_{field.name}"
        if field.dataType in _PARSERS:
            parse, validity_check, reason = _PARSERS[field.dataType]
            parsed_cols[typed_name], exprs[name] = parse(name), typed_name
            rejection_cases.append(
                f"WHEN {name} IS NOT NULL AND ({validity_check.format(typed_name)}) IS NOT TRUE THEN '{reason}'"
            )
        elif layout.missing_marker and name not in layout.required:
            exprs[name] = f"nullif({name}, '{layout.missing_marker}')"
    exprs["reason"] = f"coalesce(shape, CASE {' '.join(rejection_cases)} END)"
    return _select_with_pushdown_barrier(
        _split_fields(lines, layout).withColumns(parsed_cols), lines.columns, exprs
    )


def parse_typed_rows(
    lines: DataFrame, layout: FileLayout, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse valid lines into typed rows, with the input columns named in `keep` first."""
    return (
        validate_lines(lines, layout)
        .filter(isnull("reason"))
        .select(*keep, *layout.schema.names)
    )


def get_rejected_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the lines that `parse_typed_rows` drops, each with the first matching rejection reason."""
    return (
        validate_lines(lines, layout)
        .filter(isnotnull("reason"))
        .select(*lines.columns, "reason")
    )
