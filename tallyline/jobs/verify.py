"""Verify an output folder before downstream use, regardless of which program wrote it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    rank,
    sequence,
)

from tallyline.operators.sorting import parse_sort_keys
from tallyline.plans import Job
from tallyline.sources.outputs import is_intact, read_provenance
from tallyline.sources.text import read_lines, read_records


def verify_output(
    spark: SparkSession,
    job: Job,
    output: str,
    sep: str = "\t",
    page_size: int = 100_000,
) -> DataFrame:
    """Return one row with the total, ``unreadable`` and ``out_of_order`` record counts for an output of ``job``.

    The output is ``complete`` if it has a success marker, every record is readable, and it matches the size and
    ``expected_count`` recorded at write time. Other programs record neither value.
    Adjacent records are compared in pages that overlap by one record, so file boundaries are also checked.
    """
    records = read_records(
        spark, output, job.schema, sep, position="pos", flag="is_unreadable"
    )
    primary_page, next_row_page = (
        floor((col("pos") + offset) / page_size) for offset in (0, 1)
    )
    page_window = Window.partitionBy("page", "is_unreadable")
    ranked_df = (
        records.withColumn("page", explode(sequence(primary_page, next_row_page)))
        .withColumn(
            "rank", rank().over(page_window.orderBy(*parse_sort_keys(job.order)))
        )
        .withColumn(
            "falls_back", col("rank") < lag("rank").over(page_window.orderBy("pos"))
        )
    )
    is_primary_page = col("page") == primary_page
    is_unreadable = col("is_unreadable")
    record_count = count_if(is_primary_page)
    unreadable_count = count_if(is_primary_page & is_unreadable)
    expected_count = lit(read_provenance(spark, output).get("lines_written")).cast(
        "bigint"
    )
    has_all_records = (unreadable_count == 0) & (
        record_count == coalesce(expected_count, record_count)
    )
    return ranked_df.agg(
        lit(job.name).alias("job_name"),
        (has_all_records & is_intact(spark, output)).alias("complete"),
        record_count.alias("record_count"),
        expected_count.alias("expected_count"),
        unreadable_count.alias("unreadable"),
        count_if(col("falls_back") & ~is_unreadable).alias("out_of_order"),
    )


def compare_outputs(
    spark: SparkSession, first_path: str, second_path: str
) -> DataFrame:
    """Return the lines whose occurrence counts differ between two outputs, ignoring order and file boundaries."""
    tagged_dfs = [
        read_lines(spark, path).withColumn("side", lit(side))
        for side, path in enumerate((first_path, second_path))
    ]
    count_exprs = (
        count_if(col("side") == side).alias(name)
        for side, name in enumerate(("in_first", "in_second"))
    )
    return (
        DataFrame.union(*tagged_dfs)
        .groupBy("value")
        .agg(*count_exprs)
        .filter(col("in_first") != col("in_second"))
    )
