"""Compute exact table and column profiles.

All column profiles build on `value_counts`, so frequent values are aggregated before the shuffle and
string metrics are computed once per distinct value.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    isnan,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    row_number,
    split,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from quotemill.functions.numbers import finite_or_null
from quotemill.session import create_small_dataframe
from quotemill.storage.scratch import materialize

Tables = Mapping[str, DataFrame]
COLUMN_KEY = ("source", "column_name")

# The value columns of `value_counts` and their Spark types. Dates are stored as days since the Unix epoch.
_VALUE_COLUMN_TYPES = {"text": "string", "real": "double", "whole": "long"}

# Alert thresholds for `profile_alerts`.
_MISSING_RATE_THRESHOLD = 0.01
_ZERO_RATE_THRESHOLD = 0.01
_IMBALANCE_THRESHOLD = 0.5
_HIGH_CARDINALITY_THRESHOLD = 50


def null_if_missing(field: StructField) -> Column:
    """Return the column with non-finite numbers and empty strings replaced by null."""
    if isinstance(field.dataType, StringType):
        return nullif(col(field.name), lit(""))
    return (
        finite_or_null(field.name)
        if isinstance(field.dataType, DoubleType | FloatType)
        else col(field.name)
    )


def _classify_data_type(data_type: DataType) -> str:
    kind_by_type = {
        StringType: "text",
        FractionalType: "real",
        IntegralType: "whole",
        DateType: "date",
    }
    for base_type, kind in kind_by_type.items():
        if isinstance(data_type, base_type):
            return kind
    raise TypeError(
        f"cannot profile a column of type {data_type.simpleString()}; cast it to string"
    )


def _profile_each_table(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = (
        profile_fn(df).select(lit(source).alias("source"), "*")
        for source, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _build_column_metadata(tables: Tables) -> DataFrame:
    """Build one row per profiled column, keyed by `column_id`. The result size depends only on the schemas."""
    fields = [(source, field) for source, df in tables.items() for field in df.schema]
    rows = [
        (column_id, source, field.name, _classify_data_type(field.dataType))
        for column_id, (source, field) in enumerate(fields)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_small_dataframe(
        spark, rows, "column_id int, source string, column_name string, kind string"
    )


def value_counts(tables: Tables) -> DataFrame:
    """Count the `frequency` of each value in each column. Missing values are null in all three value columns."""
    count_dfs, first_id = [], 0
    for df in tables.values():
        stack_args_by_column = {}
        for column_id, field in enumerate(df.schema, first_id):
            kind = _classify_data_type(field.dataType)
            value_column, value = (
                ("whole", unix_date(field.name))
                if kind == "date"
                else (kind, null_if_missing(field))
            )
            stack_args_by_column.setdefault(value_column, []).extend(
                [lit(column_id), value.cast(_VALUE_COLUMN_TYPES[value_column])]
            )
        first_id += len(df.schema)
        for value_column, stack_args in stack_args_by_column.items():
            unpivoted = df.select(
                stack(lit(len(stack_args) // 2), *stack_args).alias(
                    "column_id", value_column
                )
            )
            value_exprs = (
                name if name == value_column else f"cast(null as {type_}) as {name}"
                for name, type_ in _VALUE_COLUMN_TYPES.items()
            )
            count_dfs.append(
                unpivoted.groupBy("column_id", value_column)
                .count()
                .selectExpr("column_id", *value_exprs, "count frequency")
            )
    return reduce(DataFrame.union, count_dfs)


def _is_value_present() -> Column:
    return isnotnull("text") | isnotnull("real") | isnotnull("whole")


def _numeric_value() -> Column:
    return coalesce("real", col("whole").cast("double"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("frequency")).otherwise(0))


def _length_aggregates() -> list[Column]:
    length = F.length("text")
    mean = try_divide(
        F.sum(length * col("frequency")), _count_rows_where(isnotnull("text"))
    )
    return [
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        mean.alias("mean_length"),
    ]


def _most_frequent(value_column: str) -> Column:
    """Aggregate value counts into the mode of `value_column` and its `frequency`. Ties go to the smallest value."""
    return F.min(
        when(
            isnotnull(value_column),
            struct(-col("frequency"), value_column, "frequency"),
        )
    )


def _is_numeric() -> Column:
    return col("kind").isin("real", "whole")


def profile_table(tables: Tables) -> DataFrame:
    """Count each table's rows, columns, missing cells, redundant duplicates, and distinct rows that have duplicates.

    Rows are compared by 128-bit hashes to avoid shuffling strings. For a trillion rows, the probability of any
    hash collision is about one in 10^15.
    """

    def is_missing(field: StructField) -> Column:
        if isinstance(field.dataType, DoubleType | FloatType):
            return isnull(field.name) | isnan(field.name)
        return null_if_missing(field).isNull()

    def compute_table_stats(df: DataFrame) -> DataFrame:
        occurrences = col("_copies")
        missing_count = reduce(
            operator.add, (is_missing(field).cast("int") for field in df.schema)
        )
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = [*df.columns, *map(isnull, df.columns)]
        hash_columns = (
            xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")
        )
        return (
            df.groupBy(*hash_columns, missing_count.alias("_missing"))
            .agg(F.count("*").alias("_copies"))
            .agg(
                zeroifnull(F.sum(occurrences)).alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
                zeroifnull(F.sum(occurrences * col("_missing"))).alias("missing_cells"),
                zeroifnull(F.sum(occurrences - 1)).alias("duplicate_rows"),
                count_if(occurrences > 1).alias("repeated_rows"),
            )
        )

    return _profile_each_table(tables, compute_table_stats)


def profile_columns(tables: Tables) -> DataFrame:
    """Profile each column's missing, distinct and singleton value counts, string lengths and numeric range."""
    numeric_value = _numeric_value()
    metrics = (
        value_counts(tables)
        .groupBy("column_id")
        .agg(
            _count_rows_where(~_is_value_present()).alias("missing"),
            count_if(_is_value_present()).alias("distinct_values"),
            count_if(_is_value_present() & (col("frequency") == 1)).alias(
                "single_values"
            ),
            *_length_aggregates(),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            _count_rows_where(numeric_value == 0).alias("zeros"),
        )
    )
    profile = _build_column_metadata(tables).join(metrics, "column_id", "left")
    filled = profile.fillna(0, ["missing", "distinct_values", "single_values", "zeros"])
    numeric_metrics = {
        name: when(_is_numeric(), col(name))
        for name in ("min_value", "max_value", "zeros")
    }
    return filled.withColumns(numeric_metrics).drop("column_id", "kind")


def profile_top_values(tables: Tables, count: int = 10) -> DataFrame:
    """Return the `count` most frequent values per column. Each task applies the limit locally before the final shuffle."""
    frequency_window = Window.partitionBy("column_id").orderBy(
        desc("frequency"), *_VALUE_COLUMN_TYPES
    )
    ranked = (
        value_counts(tables)
        .filter(_is_value_present())
        .withColumn("position", row_number().over(frequency_window))
    )
    date_string = date_from_unix_date(col("whole").try_cast("int")).cast("string")
    return (
        ranked.filter(col("position") <= count)
        .join(_build_column_metadata(tables), "column_id")
        .select(
            *COLUMN_KEY,
            "position",
            when(col("kind") == "date", date_string)
            .otherwise(col("text"))
            .alias("text_value"),
            when(_is_numeric(), _numeric_value()).alias("number_value"),
            "frequency",
        )
    )


def profile_text_columns(tables: Tables) -> DataFrame:
    """Compute row, missing and distinct counts, string lengths and the mode for each column of string-only tables."""
    mode = _most_frequent("text")
    metrics = (
        value_counts(tables)
        .groupBy("column_id")
        .agg(
            F.sum("frequency").alias("row_count"),
            _count_rows_where(isnull("text")).alias("missing"),
            F.count("text").alias("distinct_values"),
            *_length_aggregates(),
            mode["text"].alias("top_value"),
            mode["frequency"].alias("top_count"),
        )
    )
    profile = _build_column_metadata(tables).join(metrics, "column_id", "left")
    return profile.fillna(0, ["row_count", "missing", "distinct_values"]).drop(
        "column_id", "kind"
    )


def _compute_token_stats(
    counts: DataFrame, tokens: Column, token_type: str
) -> DataFrame:
    """Compute the total and distinct token counts and the most frequent token for each text column."""
    exploded = counts.select("column_id", "frequency", explode(tokens).alias("token"))
    token_counts = exploded.groupBy("column_id", "token").agg(
        F.sum("frequency").alias("frequency")
    )
    return token_counts.groupBy("column_id").agg(
        F.sum("frequency").alias(f"{token_type}s"),
        F.count("*").alias(f"distinct_{token_type}s"),
        _most_frequent("token")["token"].alias(f"top_{token_type}"),
    )


def profile_alerts(tables: Tables) -> DataFrame:
    """Return each column's comma-separated `alerts`, their underlying metrics, and word and character statistics.

    `imbalance` is 1 minus the normalized entropy of the values: 0 when all values are equally
    frequent and near 1 when one dominates.
    """
    counts = materialize(value_counts(tables))
    frequency = col("frequency")
    text = col("text")
    present_count = _count_rows_where(_is_value_present())
    distinct_count = count_if(_is_value_present())
    entropy = log(present_count) - try_divide(
        F.sum(when(_is_value_present(), frequency * log(frequency))), present_count
    )
    metrics = counts.groupBy("column_id").agg(
        F.sum(frequency).alias("row_count"),
        _count_rows_where(~_is_value_present()).alias("missing"),
        distinct_count.alias("distinct_values"),
        F.round(1 - try_divide(entropy, log(distinct_count)), 6).alias("imbalance"),
        _count_rows_where(_numeric_value() == 0).alias("zeros"),
        _count_rows_where(_numeric_value() < 0).alias("negatives"),
        _count_rows_where(text.rlike(r"^\s|\s\z")).alias("padded_values"),
        _count_rows_where(octet_length(text) > F.length(text)).alias(
            "non_ascii_values"
        ),
    )
    word_stats = _compute_token_stats(
        counts, regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]++"), 0), "word"
    )
    char_stats = _compute_token_stats(counts, split(text, ""), "character")

    profile = (
        _build_column_metadata(tables)
        .join(metrics, "column_id", "left")
        .fillna(0, ["row_count", "missing", "distinct_values"])
    )
    profile = (
        profile.join(word_stats, "column_id", "left")
        .join(char_stats, "column_id", "left")
        .withColumns(
            {name: when(_is_numeric(), col(name)) for name in ("zeros", "negatives")}
            | {
                name: when(col("kind") == "text", col(name))
                for name in ("padded_values", "non_ascii_values")
            }
        )
    )
    alerts = concat_ws(
        ",", *(when(condition, alert) for alert, condition in _alert_rules().items())
    )
    return profile.select(
        *COLUMN_KEY,
        alerts.alias("alerts"),
        *profile.drop("column_id", "kind", *COLUMN_KEY).columns,
    )


def _alert_rules() -> dict[str, Column]:
    row_count = col("row_count")
    missing_count = col("missing")
    distinct_count = col("distinct_values")
    return {
        "empty": distinct_count == 0,
        "constant": distinct_count == 1,
        "unique": (distinct_count > 1) & (distinct_count == row_count - missing_count),
        "high_cardinality": (col("kind") == "text")
        & (distinct_count > _HIGH_CARDINALITY_THRESHOLD),
        "imbalanced": col("imbalance") > _IMBALANCE_THRESHOLD,
        "often_missing": missing_count > row_count * _MISSING_RATE_THRESHOLD,
        "many_zeros": col("zeros") > row_count * _ZERO_RATE_THRESHOLD,
        "negative_values": col("negatives") > 0,
        "padded_text": col("padded_values") > 0,
    }
