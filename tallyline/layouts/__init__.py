"""Line layouts for parsing input files into typed DataFrames."""

from tallyline.layouts.access import ACCESS_LOG
from tallyline.layouts.base import Layout, MalformedLineError
from tallyline.layouts.results import DAILY_COUNTS, EXTREMES
from tallyline.layouts.station import STATION_READINGS

__all__ = [
    "ACCESS_LOG",
    "DAILY_COUNTS",
    "EXTREMES",
    "STATION_READINGS",
    "Layout",
    "MalformedLineError",
]
