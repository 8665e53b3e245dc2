"""Defaults shared by the jobs: bin width, split date, thresholds, model settings."""

from __future__ import annotations

# Width of a time bin in minutes.
BIN_MINUTES = 15

# Train rows are those with time_bin before this naive wall time; the rest are test.
DEFAULT_CUTOFF = "2025-02-15 00:00:00"

# Forecasts for the "next bin" use the latest row strictly before this time.
DEFAULT_AS_OF = "2025-04-01 00:00:00"

# Span the trip files are expected to cover.  Pickups outside it are reported as
# stray.
DEFAULT_SPAN = ("2025-01-01 00:00:00", "2025-04-01 00:00:00")

# Zone ids that mean "unknown location" in the trip files.  They stay ordinary keys.
UNKNOWN_ZONES = (264, 265)

# Fallbacks for the two ratios: elasticity when a cell has no requests,
# DER when a cell has no arriving drivers.
ELASTICITY_WHEN_NO_DEMAND = 0.0
DER_WHEN_NO_SUPPLY = 1.0

# Surge bands: lower bounds of the upper four levels, then the five level names
# and the suggested action for each level, lowest band first.  A value exactly
# on a bound belongs to the higher band.
SURGE_BOUNDS = (0.8, 1.2, 1.5, 2.0)
SURGE_LEVELS = ("Low Demand", "Normal", "Moderate Surge", "High Surge", "Extreme Surge")
SURGE_ACTIONS = ("reduce_drivers", "no_change", "add_drivers", "surge_pricing", "maximum_pricing")

# DER at or above which a cell raises a streaming alert (High Surge and above).
ALERT_DER = 1.5

# A zone with fewer requests per driver than this has drivers to spare, and
# drivers come from zones at most this many seconds away (one bin).
SPARE_DER = 0.8
MAX_TRAVEL_S = 900

# Key factor rules: rain above 1 mm, rush hours 7-9 and 17-19 inclusive,
# demand velocity above 20, supply elasticity below 0.5.
RAIN_MM = 1.0
MORNING_RUSH = (7, 9)
EVENING_RUSH = (17, 19)
HIGH_VELOCITY = 20.0
LOW_SUPPLY = 0.5
FACTOR_NAMES = ("rain", "morning_rush", "evening_rush", "high_velocity", "low_supply")

# Baseline score weights for lag 1, lag 2, elasticity and velocity/10.
BASELINE_WEIGHTS = (0.4, 0.2, 0.3, 0.1)

# Base features picked from the feature table by name, and the full model order.
BASE_FEATURES = (
    "supply_elasticity",
    "der_lag_1",
    "der_lag_2",
    "demand_velocity",
    "demand_velocity_lag_1",
)
MODEL_FEATURES = BASE_FEATURES + ("temp", "precip", "hour_sin", "hour_cos")
LABEL = "target_der"

# Boosted trees: 100 trees of depth 6, learning rate 0.1, squared error, seed 42.
GBT_TREES = 100
GBT_DEPTH = 6
GBT_LEARNING_RATE = 0.1
GBT_SEED = 42

# Time zone of the trip wall-clock times, for the local-time weather variant.
CITY_TIME_ZONE = "America/New_York"
