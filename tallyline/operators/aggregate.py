"""Grouped aggregations. Each uses map-side partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnan, struct, when
from pyspark.sql.types import DoubleType, FloatType

from tallyline.functions.numbers import normalize_negative_zero
from tallyline.operators.reshape import as_column_names


def count_by_key(
    df: DataFrame, key: str | Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    """Count rows per key. Null keys form their own group."""
    return df.groupBy(as_column_names(key)).agg(count("*").alias(output_col))


def extremes_by_key(df: DataFrame, key: str | Sequence[str], col: str) -> DataFrame:
    """Return the ``max_value`` and ``min_value`` of ``col`` per key, ignoring null and NaN.

    Keys with no valid values are retained, with both columns null.
    """
    value = df[col]
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        value = when(~isnan(value), normalize_negative_zero(value))
    return df.groupBy(as_column_names(key)).agg(
        F.max(value).alias("max_value"), F.min(value).alias("min_value")
    )


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Also supports streaming DataFrames."""
    keys = as_column_names(key)
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def histogram(df: DataFrame, key: str | Sequence[str], col: str) -> DataFrame:
    """Return the ``frequency``, ``cumulative`` frequency and per-key ``total`` for each key and ``col`` value.

    Intended for columns with bounded cardinality, such as days or tenths of a degree: a single task
    processes only a key's distinct values, regardless of its row count.
    """
    keys = as_column_names(key)
    window = Window.partitionBy(keys)
    return count_by_key(df, [*keys, col], "frequency").withColumns(
        {
            "cumulative": F.sum("frequency").over(window.orderBy(col)),
            "total": F.sum("frequency").over(window),
        }
    )


def histogram_percentile(col: str, percent: int | Column) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of ``col`` over `histogram` output."""
    return F.min(
        when(F.col("cumulative") * 100 >= F.col("total") * percent, F.col(col))
    )


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Return an aggregate expression summing ``amount`` where ``condition`` holds, or 0 if no row matches."""
    return F.sum(
        when(condition, F.col(amount) if isinstance(amount, str) else amount).otherwise(
            0
        )
    )
