"""Infer column types for all raw input files in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, coalesce, col, count, lit, when

from quotemill.functions import parsing
from quotemill.sources.delimited import FileLayout, parse_complete_records

# One bit per candidate type, from narrowest to widest. A value's mask has a bit set for each compatible type.
_TYPE_BITS = {"int": 1, "bigint": 2, "decimal": 4, "double": 8, "date": 16}
_UP_TO_38_DIGITS = r"^[+-]?+0*+[0-9]{0,38}\z"
_NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names)


def _compatible_type_mask(column: str) -> Column:
    text = col(column)
    as_long = text.try_cast("long")
    integer_mask = (
        when(
            as_long.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "decimal", "double"),
        )
        .when(as_long.isNotNull(), _type_mask("bigint", "decimal", "double"))
        .when(text.rlike(_UP_TO_38_DIGITS), _type_mask("decimal", "double"))
        .otherwise(_type_mask("double"))
    )
    # Cheap checks run first so most values need only one regex. Signs, decimal points and digits sort before ":".
    return (
        when(text.isin(*_NON_FINITE_LITERALS), _type_mask("double"))
        .when(text >= ":", 0)
        .when(~text.contains(".") & text.rlike(parsing.INTEGER), integer_mask)
        .when(
            text.contains("-") & parsing.parse_date(column).isNotNull(),
            _type_mask("date"),
        )
        .when(parsing.parse_number(column).isNotNull(), _type_mask("double"))
        .when(text.isNotNull(), 0)
    )


def infer_column_types(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the narrowest compatible type and the non-null value count for each file and column."""
    unpivoted_df = parse_complete_records(lines, layout).unpivot(
        "file_name", layout.schema.names, "column_name", "text"
    )
    column_stats = unpivoted_df.groupBy("file_name", "column_name").agg(
        bit_and(_compatible_type_mask("text")).alias("fits"),
        count("text").alias("value_count"),
    )
    compatible_types = (
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    inferred_type = coalesce(*compatible_types, lit("string"))
    return column_stats.select(
        "file_name", "column_name", inferred_type.alias("inferred_type"), "value_count"
    )


def parse_with_inferred_types(
    lines: DataFrame, layout: FileLayout, file_name: str
) -> DataFrame:
    """Parse one file's records, casting each column to the type inferred from that file."""
    file_lines = lines.filter(col("file_name") == file_name)
    inferred_types = dict(
        infer_column_types(file_lines, layout)
        .select("column_name", "inferred_type")
        .collect()
    )
    target_types = {
        name: inferred_types.get(name, "string").replace("decimal", "decimal(38,0)")
        for name in layout.schema.names
    }
    return parse_complete_records(file_lines, layout).select(
        [col(name).try_cast(dtype) for name, dtype in target_types.items()]
    )
