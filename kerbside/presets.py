"""Default settings of the jobs: the watched site, its junctions, the allow-list and the period.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as dt

# Air-quality parameters the hourly tables keep, as delivered (10-second readings).
PARAMETER_SUFFIX = "_PT10S"
ALLOWED_PARAMETERS = (
    "CO_PT10S", "O3_PT10S", "NO2_PT10S", "NO_PT10S", "PM10_PT10S",
    "PM25_PT10S", "PM100_PT10S", "TA_PT10S", "RH_PT10S", "PA_PT10S",
)
# Column order of every wide environment table.
MEASURES = ("CO", "NO", "NO2", "O3", "PM10", "PM100", "PM25", "TA", "RH", "PA")
TRAFFIC_MEASURES = ("traffic_pkw_total", "traffic_pkw_avg_speed")

# The watched site and the two counting locations at its junction (exact text).
WATCHED_SITE_ID = 1001
WATCHED_LOCATIONS = (
    "Kreuzung Lindenhofstraße / Körnerweg",
    "Kreuzung Lindenhofstraße / Ölmühlgasse",
)
VEHICLE_TYPE = "Car"

# Half width, in degrees, of the square box around a site centre.
BOX_TOLERANCE = 0.0003

# Environment slices per day and the hour each slice ends at (relative to its day).
SLICES = ("00-08", "08-16", "16-00")
SLICE_END_HOURS = {"00-08": 8, "08-16": 16, "16-00": 24}
SLICE_START_HOURS = {"00-08": 0, "08-16": 8, "16-00": 16}

# The delivered period, the week of the weekly traffic jobs, and that of the weekly air-quality report.
PERIOD_START = dt.date(2026, 3, 2)
PERIOD_END = dt.date(2026, 3, 29)
WEEK_START = dt.date(2026, 3, 9)
WEEK_END = dt.date(2026, 3, 15)
REPORT_START = dt.date(2026, 3, 16)
REPORT_END = dt.date(2026, 3, 22)

# Rows per chunk of array positions when a counter state is carried through a file.
COUNTER_CHUNK_ROWS = 1 << 20
