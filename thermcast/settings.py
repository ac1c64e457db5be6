"""Defaults shared by every job. Each can be overridden where it is used."""

ZONE = "zone_id"

# Base temperature for heating degree days: the daily mean (°C) below which buildings are heated.
HDD_BASE_C = 15.5

# Model feature columns, in order, and the target column.
MODEL_INPUTS = ("hdd", "avg_wind_ms", "linepack", "day_of_week", "is_weekend", "month")
TARGET = "demand_mcm"

# Features derived from the date, which therefore mean the same in every zone.
CALENDAR_INPUTS = ("day_of_week", "is_weekend", "month")

# Maps the gas service's publication ids to the stored data item names.
PUBLICATION_ITEMS = {
    "PUBOB637": "actual_demand",
    "PUBOB28": "demand_forecast",
    "PUBOB692": "total_supply",
    "PUBOB693": "linepack",
}
GAS_UNIT = "mcm/d"

# Maps each queue on which the scrapers announce new data to its source feed.
QUEUE_SOURCES = {
    "/queue/gas.national": "gas",
    "/queue/gas.entsog": "outages",
    "/queue/gas.weather": "weather",
}

BACKFILL_YEARS = 3
HORIZON_DAYS = 7
REFRESH_SECONDS = 60

MIN_TRAINING_ROWS = 60
TRAIN_FRACTION = 0.8
NUM_FOLDS = 5
WINDOW_ROWS = 14
SEARCH_TRIALS = 30
VERSIONS_TO_KEEP = 3
SEED = 42
