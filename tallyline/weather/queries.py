"""Entry points for the weather queries over the tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.intake.merges import StationDayStore
from tallyline.layouts import EXTREMES, STATION_READINGS
from tallyline.layouts.station import reports, get_latest_station_reports, with_degrees
from tallyline.operators.reshape import unpivot_measures
from tallyline.operators.sorting import sort_records
from tallyline.sources.files import exists
from tallyline.sources.scratch import make_scratch_folder
from tallyline.sources.tables import read_table
from tallyline.sources.text import read_records, write_records
from tallyline.weather import (
    breaks,
    climate,
    events,
    extremes,
    measures,
    models,
    neighbours,
    precipitation,
    rarity,
    series,
)


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports(read_table(spark, data_dir, "station_lines"))


def _read_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged ``station_days`` store if it exists; otherwise deduplicate the reports from the raw lines."""
    store_path = f"{data_dir}/station_days"
    return (
        StationDayStore(spark, store_path).days()
        if exists(spark, store_path)
        else get_latest_station_reports(_read_reports(spark, data_dir))
    )


def _read_precipitation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_station_reports(
        measures.with_measures(_read_reports(spark, data_dir)), "precipitation"
    )


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report into a typed row, replacing missing-value sentinels with null."""
    return measures.clean_measures(_read_reports(spark, data_dir))


def pooled_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each station-day's high and low into two rows with a single value column."""
    return unpivot_measures(
        with_degrees(_read_station_days(spark, data_dir)),
        ["station", "obs_date"],
        ["high", "low"],
    )


def sorted_station_days(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("high:desc", "low", "station", "obs_date"),
    sep: str = " ",
) -> DataFrame:
    """Export all daily observations as sorted text records and read them back with their positions."""
    export_path = f"{make_scratch_folder(spark, 'export')}/station_days"
    write_records(
        sort_records(with_degrees(_read_station_days(spark, data_dir)), by),
        export_path,
        sep,
    )
    return read_records(
        spark,
        export_path,
        "station string, obs_date date, high double, low double",
        sep,
        "pos",
    )


def yearly_extremes_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly extremes across the station readings and other archives."""
    readings_df = STATION_READINGS.table(
        read_table(spark, data_dir, "station_lines"), "raw_line"
    )
    archived_df = EXTREMES.table(
        read_table(spark, data_dir, "extremes_lines"), "raw_line"
    )
    return extremes.consolidate_extremes(readings_df, archived_df)


def yearly_extremes_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's yearly extremes before and after corrections."""
    return extremes.restate_extremes(_read_reports(spark, data_dir))


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncating readings to three characters affects the yearly extremes."""
    return extremes.audit_truncation(_read_reports(spark, data_dir))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven percentiles of each year's temperatures."""
    return extremes.yearly_percentiles(_read_reports(spark, data_dir))


def station_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's yearly extremes, frost days, hot days and degree days."""
    return extremes.summarize_station_years(_read_station_days(spark, data_dir))


def yearly_record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three hottest and three coldest stations."""
    return extremes.record_holders(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def country_extremes_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate extremes and station coverage by country and year, with subtotals."""
    return extremes.country_rollup(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station broke its record for that calendar day."""
    return extremes.record_breaking_days(_read_station_days(spark, data_dir))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly temperature deviation from its normal."""
    return climate.monthly_anomalies(_read_station_days(spark, data_dir))


def gridded_yearly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted temperature anomaly for each year."""
    return climate.gridded_anomaly(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend per decade."""
    return climate.warming_trends(_read_station_days(spark, data_dir))


def station_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's temperature effect, controlling for which stations reported."""
    return climate.year_effects(_read_station_days(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days that are unusually hot for their station."""
    return series.heat_waves(_read_station_days(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in which a station reported no temperature."""
    return series.outages(_read_station_days(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily highs and lows with gaps of up to a week filled."""
    return series.fill_gaps(_read_station_days(spark, data_dir))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily observations with suspected sensor or data entry errors."""
    return series.suspect_readings(_read_station_days(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily highs that are outliers relative to the nearest stations."""
    return neighbours.check_against_neighbours(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into regional networks and compute each network's all-time extremes."""
    return neighbours.station_networks(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_break_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily observations, adjusted for level shifts detected against neighbouring stations."""
    return breaks.adjust_series(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six climate types."""
    return models.cluster_climates(_read_station_days(spark, data_dir))


def next_day_high_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Predict daily highs one day ahead for dates on or after ``cutoff``."""
    return models.predict_next_high(_read_station_days(spark, data_dir), cutoff)


def temperature_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-, 50- and 100-year return levels for highs and lows."""
    return rarity.return_levels(_read_station_days(spark, data_dir))


def warm_days_and_cold_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unseasonably warm highs and cold lows per station and year."""
    return rarity.warm_days_and_cold_nights(_read_station_days(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly precipitation total, wet day count and daily maximum."""
    return precipitation.monthly_totals(_read_precipitation_days(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more days in which a station's precipitation was below the wet-day threshold."""
    return precipitation.dry_spells(_read_precipitation_days(spark, data_dir))


def missing_high_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing highs from neighbouring stations."""
    return neighbours.estimate_missing_highs(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group heat waves at nearby stations into events, with their date range, station count and peak temperature."""
    return events.regional_heat_events(
        _read_station_days(spark, data_dir), _read_stations(spark, data_dir)
    )


def archive_extremes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's years with sentinel values, inverted extremes or conflicting records."""
    return extremes.audit_archives(
        EXTREMES.table(read_table(spark, data_dir, "extremes_lines"), "raw_line")
    )
