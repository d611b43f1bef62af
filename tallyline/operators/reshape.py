"""Row-level reshaping operators. None of them triggers a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct, when

from tallyline.functions.strings import words_of


def as_column_names(columns: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumn``, the optimizer inlines the expression into every filter that uses it, so a line
    would be split once per check. Wrapping the expressions in a single-row generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def tokenize(df: DataFrame, col: str) -> DataFrame:
    """Replace the text column ``col`` with ``word``, one row per token. Blank text produces no rows."""
    return df.select(
        *(name for name in df.columns if name != col),
        explode(words_of(df[col])).alias("word")
    )


def unpivot_measures(
    df: DataFrame, key: str | Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``key`` and ``reading``, dropping the source column name."""
    return df.unpivot(
        as_column_names(key), list(value_cols), "_measure", "reading"
    ).drop("_measure")


def replace_sentinel_with_null(
    df: DataFrame, col: str, sentinel: float | Sequence[float] = 999.0
) -> DataFrame:
    """Replace one or more missing-value sentinels in ``col`` with null. No rows are dropped."""
    sentinels = list(sentinel) if isinstance(sentinel, Sequence) else [sentinel]
    return df.withColumn(col, when(~df[col].isin(sentinels), df[col]))
