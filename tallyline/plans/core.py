"""The five jobs and the two chains built from them. Each parses, aggregates and sorts its input lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyline.functions.strings import words_of
from tallyline.layouts import (
    ACCESS_LOG,
    DAILY_COUNTS,
    EXTREMES,
    STATION_READINGS,
    Layout,
)
from tallyline.layouts.station import MISSING_READING
from tallyline.operators.aggregate import count_by_key
from tallyline.operators.reshape import replace_sentinel_with_null, unpivot_measures
from tallyline.operators.sorting import sort_records, split_sort_key


def _with_line_count(table: DataFrame, apart: Sequence[str]) -> DataFrame:
    return table.withColumn("lines", lit(1))


@dataclass(frozen=True)
class Job:
    """A plan that transforms lines into records of ``schema``, sorted by ``order``.

    ``layout`` parses the lines, or is None if every line is valid. ``summarize`` takes the parsed rows and
    the names of additional grouping columns. It returns the records, each with its input line count in
    ``lines``. Rows whose first column is null contribute to the line count but are not output records.
    ``folds`` holds one aggregate function per non-key column, used to merge records with the same key.
    """

    name: str
    purpose: str
    layout: Layout | None
    schema: str
    order: tuple[str, ...]
    summarize: Callable[[DataFrame, Sequence[str]], DataFrame] = _with_line_count
    folds: tuple[Callable[[str], Column], ...] = ()

    def __call__(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Return the sorted records for a DataFrame with input lines in its ``value`` column."""
        summary = self.summarize(
            self.layout.table(lines, strict=strict) if self.layout else lines, ()
        )
        return self.in_order(summary.dropna(subset=self.columns[0]))

    @property
    def columns(self) -> list[str]:
        """The column names of the output schema."""
        return [definition.split()[0] for definition in self.schema.split(",")]

    @property
    def is_record(self) -> Column:
        """Whether a row returned by `tally` is an output record."""
        return col("reason").isNull() & col(self.columns[0]).isNotNull()

    def tally(self, lines: DataFrame) -> DataFrame:
        """Return the records, malformed lines and line counts in one DataFrame, using a single scan.

        Each malformed line passes through the aggregation as its own group, with its text in ``value``
        and a ``reason``. A counting job's result is therefore no larger than its output plus rejected lines.
        """
        if self.layout is None:
            return self.summarize(lines, ()).withColumn(
                "reason", lit(None).cast("string")
            )
        invalid = col("reason").isNotNull()
        reject_cols = {
            "value": when(invalid, col("value")),
            "serial": when(invalid, monotonically_increasing_id()),
        }
        summary = self.summarize(
            self.layout.parse(lines).withColumns(reject_cols), ["reason", *reject_cols]
        )
        return summary.select(*self.columns, "lines", "reason", "value")

    def combine(self, records: DataFrame) -> DataFrame:
        """Merge the records of several runs, as if a single run had processed all their input."""
        key, *value_cols = self.columns
        aggregates = [
            agg_fn(name).alias(name) for agg_fn, name in zip(self.folds, value_cols)
        ]
        return records.groupBy(key).agg(*aggregates) if aggregates else records

    def in_order(self, records: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Sort records by this job's sort keys. See `sort_records` for ``num_tasks``."""
        return sort_records(records.select(self.columns), self.order, num_tasks)

    def ordered_by(self, sort_keys: Sequence[str]) -> Job:
        """The same job with other sort keys, such as ``["max_temp:desc", "year"]``."""
        if not sort_keys or any(
            split_sort_key(key)[0] not in self.columns for key in sort_keys
        ):
            raise ValueError(f"{self.name} can be sorted by {', '.join(self.columns)}")
        return replace(self, order=tuple(sort_keys))


@dataclass(frozen=True)
class Chain:
    """A pipeline that feeds the output of a counting job into a sort job."""

    name: str
    purpose: str
    count: Job
    sort: Job

    def __call__(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Return the sorted result as a single plan, without materializing intermediate output."""
        return self.fused()(lines, strict)

    def fused(self) -> Job:
        """Fuse both steps into one job, skipping the first job's sort."""
        return replace(self.count, name=self.name, order=self.sort.order)

    def ordered_by(self, sort_keys: Sequence[str]) -> Chain:
        """Return a copy of this chain with different sort keys for its sort job."""
        return replace(self, sort=self.sort.ordered_by(sort_keys))


def unpivot_readings(table: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot both parsed readings of each station line into rows of ``year`` and ``reading``, null if missing."""
    return replace_sentinel_with_null(
        unpivot_measures(table, ["year", *id_cols], ["tmax", "tmin"]),
        "reading",
        MISSING_READING,
    )


def _count_words(lines: DataFrame, apart: Sequence[str]) -> DataFrame:
    # Append a null token to every line, so the count of null tokens equals the line count.
    tokens = array_append(words_of(col("value")), lit(None).cast("string"))
    counts = count_by_key(
        lines.withColumn("word", explode_outer(tokens)), ["word", *apart], "word_count"
    )
    return counts.withColumn(
        "lines", when(col("word").isNull(), col("word_count")).otherwise(0)
    )


def _count_dates(table: DataFrame, apart: Sequence[str]) -> DataFrame:
    return count_by_key(table, ["access_date", *apart], "access_count").withColumn(
        "lines", col("access_count")
    )


def _find_extremes(table: DataFrame, apart: Sequence[str]) -> DataFrame:
    by_year = unpivot_readings(table, *apart).groupBy("year", *apart)
    line_count = (F.count("*") / 2).cast("bigint")
    return by_year.agg(
        F.max("reading").alias("max_temp"),
        F.min("reading").alias("min_temp"),
        line_count.alias("lines"),
    )


_COUNT_SCHEMA = "access_date string, access_count bigint"
_EXTREMES_SCHEMA = "year string, max_temp double, min_temp double"

WORD_COUNT = Job(
    name="word_count",
    purpose="Count every word, with its case and punctuation.",
    layout=None,
    summarize=_count_words,
    folds=(F.sum,),
    schema="word string, word_count bigint",
    order=("word",),
)
DAILY_ACCESS_COUNT = Job(
    name="daily_access_count",
    purpose="Count the lines of login logs per date, as the date is spelled.",
    layout=ACCESS_LOG,
    summarize=_count_dates,
    folds=(F.sum,),
    schema=_COUNT_SCHEMA,
    order=("access_date",),
)
ACCESS_COUNT_SORT = Job(
    name="access_count_sort",
    purpose="Sort daily counts from least to most traffic.",
    layout=DAILY_COUNTS,
    schema=_COUNT_SCHEMA,
    order=("access_count", "access_date"),
)
YEARLY_EXTREMES = Job(
    name="yearly_extremes",
    purpose="Find each year's highest and lowest reading, with highs and lows pooled.",
    layout=STATION_READINGS,
    summarize=_find_extremes,
    folds=(F.max, F.min),
    schema=_EXTREMES_SCHEMA,
    order=("year",),
)
YEARLY_EXTREMES_SORT = Job(
    name="yearly_extremes_sort",
    purpose="Sort yearly extremes, by default by maximum, minimum and year.",
    layout=EXTREMES,
    schema=_EXTREMES_SCHEMA,
    order=("max_temp", "min_temp", "year"),
)

ACCESS_RANKING = Chain(
    name="access_ranking",
    purpose="From login logs to dates ordered by traffic.",
    count=replace(
        DAILY_ACCESS_COUNT, layout=ACCESS_LOG.forbidding("\t", "access_date")
    ),
    sort=ACCESS_COUNT_SORT,
)
YEARLY_EXTREMES_RANKING = Chain(
    name="yearly_extremes_ranking",
    purpose="From station summaries to years ordered by their extremes.",
    count=YEARLY_EXTREMES,
    sort=YEARLY_EXTREMES_SORT,
)

JOBS = {
    job.name: job
    for job in (
        WORD_COUNT,
        DAILY_ACCESS_COUNT,
        ACCESS_COUNT_SORT,
        YEARLY_EXTREMES,
        YEARLY_EXTREMES_SORT,
    )
}
CHAINS = {chain.name: chain for chain in (ACCESS_RANKING, YEARLY_EXTREMES_RANKING)}
