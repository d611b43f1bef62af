"""Station temperature analyses. Most take the output of `tallyline.layouts.station.get_latest_station_reports`.

That table has one row per station and date, so a per-station window is bounded by the number of dates,
even if the input is so skewed that one station accounts for a third of all lines.
"""
