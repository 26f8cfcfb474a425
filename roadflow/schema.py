"""Names, layouts and defaults shared by every layer."""

from __future__ import annotations

# A day has 96 quarter-hour slots; slot 0 covers 00:00-00:15.
SLOTS = 96
SLOT_MINUTES = 15
READING_COLUMNS = [f"V{i:02d}" for i in range(SLOTS)]

SITE = "NB_SCATS_SITE"
DETECTOR = "NB_DETECTOR"
REGION = "NM_REGION"
RAW_DATE = "QT_INTERVAL_COUNT"
ALARMS = "CT_ALARM_24HOUR"
SOURCE_FILE = "source_file"
ARRIVED_AT = "arrived_at"

# Columns a delivered file must carry (bound by header name).
REQUIRED_COLUMNS = [SITE, RAW_DATE, DETECTOR, REGION, *READING_COLUMNS]

# Congestion bands on one detector's quarter-hour volume: (label, strict lower bound),
# checked from the highest band down.  Anything not above the lowest bound is "Normal".
CONGESTION_BANDS = (("High", 100), ("Medium", 75), ("Low", 50))
NORMAL_LEVEL = "Normal"

# Stored tables per layer.
RAW_TABLE = "raw_traffic"
FACT_TABLE = "traffic_silver_fact"
DIMENSION_TABLES = ("dim_region", "dim_site", "dim_time", "dim_detector")
MART_TABLES = (
    "traffic_gold_region_hourly",
    "traffic_gold_detector_hourly",
    "traffic_gold_region_monthly",
    "traffic_gold_congestion_flags",
)
REFUSED_TABLE = "refused_files"
LAYERS = {
    "raw": (RAW_TABLE,),
    "star": (FACT_TABLE, *DIMENSION_TABLES),
    "marts": MART_TABLES,
}

LOADED_COLUMNS = [
    SITE, RAW_DATE, DETECTOR, "readings", REGION, ALARMS, SOURCE_FILE, ARRIVED_AT, "Date",
]
FACT_COLUMNS = [SITE, "Date", DETECTOR, REGION, "Volume", "Hour", "Time_Label", "Fact_ID"]
REGION_VOLUME_COLUMNS = [REGION, "Date", "Time_Label", "Hourly_Volume"]
DETECTOR_VOLUME_COLUMNS = [REGION, SITE, DETECTOR, "Date", "Time_Label", "Hourly_Volume"]
REGION_MONTHLY_COLUMNS = [REGION, "Year", "Month", "Monthly_Volume"]
CONGESTION_COLUMNS = [*DETECTOR_VOLUME_COLUMNS, "Congestion_Flag", "Congestion_Level"]

# Columns each mart must carry.
MART_REQUIRED_COLUMNS = {
    "traffic_gold_region_hourly": REGION_VOLUME_COLUMNS,
    "traffic_gold_detector_hourly": DETECTOR_VOLUME_COLUMNS,
    "traffic_gold_region_monthly": REGION_MONTHLY_COLUMNS,
    "traffic_gold_congestion_flags": CONGESTION_COLUMNS,
}
