"""Group station-level heat waves into regional events."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyline.operators.graph import connected_components
from tallyline.operators.skew import salted_join
from tallyline.sources.scratch import materialize
from tallyline.weather.climate import station_cells
from tallyline.weather.series import heat_waves


def regional_heat_events(
    daily_df: DataFrame, stations_df: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Return one row per event: a connected component of heat waves sharing a day in the same or adjacent cells.

    Graph nodes are (grid cell, hot day) pairs, which avoids a pairwise join of the stations in a dense cell.
    """
    if 360 % cell_degrees:
        raise ValueError("cell_degrees must divide 360")

    def encode_node_id(day: Column, row_offset: int = 0, col_offset: int = 0) -> Column:
        grid_column = pmod(col("column") + col_offset, lit(360 // cell_degrees))
        return (day.cast("bigint") * 360 + col("row") + row_offset) * 360 + grid_column

    start_day = unix_date("start_date")
    end_day = unix_date("end_date")
    day = col("day")
    waves_df = heat_waves(daily_df).join(
        station_cells(stations_df, cell_degrees), "station"
    )
    waves_df = materialize(waves_df.withColumn("node", encode_node_id(start_day)))
    wave_days_df = waves_df.withColumn("day", explode(sequence(start_day, end_day)))
    nodes_df = materialize(
        wave_days_df.groupBy("row", "column", "day").agg(
            bool_or(day < end_day).alias("goes_on")
        )
    )

    adjacent_ids = [
        encode_node_id(day, row_offset, col_offset)
        for row_offset, col_offset in product((-1, 0, 1), repeat=2)
    ]
    dst_id = explode(
        array(*adjacent_ids, when(col("goes_on"), encode_node_id(day + 1)))
    )
    edges_df = nodes_df.select(encode_node_id(day).alias("a"), dst_id.alias("b")).join(
        nodes_df.select(encode_node_id(day).alias("b")), "b"
    )
    members_df = salted_join(waves_df, connected_components(edges_df), "node")
    events_df = members_df.groupBy("component").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        count_distinct("station").alias("station_count"),
        F.sum("day_count").alias("station_days"),
        F.max("peak_temp").alias("peak_temp"),
        min_by("station", struct(-col("peak_temp"), "station")).alias("peak_station"),
    )
    return events_df.drop("component")
