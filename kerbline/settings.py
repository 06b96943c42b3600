"""Crash dataset constants shared across jobs."""

from datetime import date

FIRST_YEAR = 2012
FIRST_DATE = date(FIRST_YEAR, 1, 1)

# Crashes are reported late, so later years are loaded but excluded from comparisons.
LAST_COMPLETE_YEAR = 2024
RECENT_YEAR_COUNT = 5
COMPLETE_YEARS = (FIRST_YEAR, LAST_COMPLETE_YEAR)
RECENT_YEARS = (LAST_COMPLETE_YEAR - RECENT_YEAR_COUNT + 1, LAST_COMPLETE_YEAR)

# Dates after the run date are invalid. It is a parameter rather than the system date, so that
# reruns are reproducible.
DEFAULT_RUN_DATE = date(2026, 6, 30)

# The state's bounding box, in degrees, with inclusive bounds.
LATITUDE_RANGE = (-39.3, -33.9)
LONGITUDE_RANGE = (140.9, 150.1)

# Renamed local government areas (LGAs), mapped from recorded name to current name.
RENAMED_LGAS = {"DUNMARROW": "TELLA-MIR"}

# The strategy goal: reduce deaths to this share of the baseline year's level by the goal year.
BASELINE_YEAR = 2019
GOAL_YEAR = 2030
GOAL_SHARE = 0.5

UNKNOWN = "Unknown"
UNKNOWN_KEY = -1
NOT_APPLICABLE = "Not applicable"
NOT_APPLICABLE_KEY = -2
