"""Recording protocol constants, used as defaults by the analyses."""

from datetime import timedelta

# A rig logs one distance and one sleep/wake state per fish in each sampling period.
SAMPLE_SECONDS = 6
SAMPLE_PERIOD = timedelta(seconds=SAMPLE_SECONDS)

# Labels as written by the rigs. Matching is exact, so any other spelling is a different label.
WILD_TYPE = "WT"
GENOTYPES = (WILD_TYPE, "HET", "MUT")
SLEEP, WAKE = "sleep", "wake"
DAY, NIGHT = "day", "night"
STATES = (SLEEP, WAKE)
PHASES = (DAY, NIGHT)

# The light schedule, and its lights-off intervals as (band_id, start_hour, end_hour).
LIGHTS_ON = timedelta(hours=8, minutes=30)
LIGHTS_OFF = timedelta(hours=22, minutes=30)
NIGHT_BANDS = ((1, 0.0, 8.5), (2, 22.5, 24.0))

# The month that the study analyses, and the day of that month that is shown in detail.
STUDY_YEAR = 2024
STUDY_MONTH = 8
DETAIL_DAY = 11

# Several fish can share a track_id; this column uniquely identifies a fish.
FISH_ID = "unique_track_id"
TIME = "sample_time"
DISTANCE = "dist_6s"
SAMPLE_KEY = (TIME, FISH_ID)

# Raw export columns that are dropped from the monthly subset.
RAW_ONLY_COLUMNS = ("experiment", FISH_ID)
