"""Structured Streaming jobs that incrementally update output tables from line tables."""

from tallyline.streaming.access import DailyVisitStream, SessionStream
from tallyline.streaming.base import StreamJob, read_line_stream
from tallyline.streaming.deliveries import DeliveryMonitorStream
from tallyline.streaming.text import TrendingWordStream, WordCountStream
from tallyline.streaming.weather import (
    RecordAlertStream,
    StationStatusStream,
    YearlyExtremesStream,
)

STREAMS = {
    "word_count": WordCountStream,
    "trending_words": TrendingWordStream,
    "daily_visits": DailyVisitStream,
    "user_sessions": SessionStream,
    "yearly_extremes": YearlyExtremesStream,
    "record_alerts": RecordAlertStream,
    "station_status": StationStatusStream,
    "delivery_monitor": DeliveryMonitorStream,
}

__all__ = [
    "STREAMS",
    "DailyVisitStream",
    "DeliveryMonitorStream",
    "RecordAlertStream",
    "SessionStream",
    "StationStatusStream",
    "StreamJob",
    "TrendingWordStream",
    "WordCountStream",
    "YearlyExtremesStream",
    "read_line_stream",
]
