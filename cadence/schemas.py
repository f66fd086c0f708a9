"""Declared schemas: raw shapes as the readers get them, and typed output tables.

Raw schemas keep the source spelling (camelCase) because JSON field matching is
case-sensitive. Numbers that may carry a fraction or arrive quoted are read as string or
double and cast once while staging, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, TS, DT, B = StringType(), LongType(), DoubleType(), IntegerType(), TimestampType(), DateType(), BooleanType()

# One JSON object per log line; file_name is the daily file the line arrived in.
RAW_EVENT_LOG = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S), ("page", S),
    ("registration", D), ("sessionId", L), ("song", S), ("status", L), ("ts", L),
    ("userAgent", S), ("userId", S), ("file_name", S),
)

# One JSON object per song file.
RAW_SONG_FILE = _struct(
    ("num_songs", L), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S), ("duration", D),
    ("year", L), ("file_name", S),
)

# Daily CSV event files: every field is text, a missing value is "".
RAW_EVENT_CSV = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", S),
    ("lastName", S), ("length", S), ("level", S), ("location", S), ("method", S), ("page", S),
    ("registration", S), ("sessionId", S), ("song", S), ("status", S), ("ts", S), ("userId", S),
    ("file_name", S),
)

# Monthly arrival extracts: numeric codes arrive as doubles.
RAW_ARRIVALS = _struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D),
    ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S),
    ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S), ("biryear", D),
    ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S), ("admnum", D), ("fltno", S),
    ("visatype", S),
)

# City statistics, one row per city and race group, in snake_case.
RAW_DEMOGRAPHICS = _struct(
    ("city", S), ("state", S), ("median_age", D), ("male_population", L),
    ("female_population", L), ("total_population", L), ("number_of_veterans", L),
    ("foreign_born", L), ("average_household_size", D), ("state_code", S), ("race", S),
    ("count", L),
)

# Column names of the semicolon-separated demographics file, in file order.
DEMOGRAPHICS_HEADER = {
    "City": "city", "State": "state", "Median Age": "median_age",
    "Male Population": "male_population", "Female Population": "female_population",
    "Total Population": "total_population", "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born", "Average Household Size": "average_household_size",
    "State Code": "state_code", "Race": "race", "Count": "count",
}

# The code-label description file, one row per text line.
RAW_LABEL_LINES = _struct(("line_no", L), ("line", S))

RAW_SCHEMAS = {
    "event_log": RAW_EVENT_LOG,
    "song_files": RAW_SONG_FILE,
    "event_csv_rows": RAW_EVENT_CSV,
    "arrival_records": RAW_ARRIVALS,
    "city_demographics": RAW_DEMOGRAPHICS,
    "label_file_lines": RAW_LABEL_LINES,
}

# ---- typed outputs -------------------------------------------------------------------

STAGED_EVENTS = _struct(
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
    ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S), ("page", S),
    ("registration", L), ("session_id", I), ("song", S), ("status", I), ("ts", L),
    ("start_time", TS), ("user_agent", S), ("user_id", I), ("file_name", S),
)

STAGED_SONGS = _struct(
    ("song_id", S), ("title", S), ("artist_id", S), ("artist_name", S), ("artist_location", S),
    ("artist_latitude", D), ("artist_longitude", D), ("duration", D), ("year", I),
    ("num_songs", I), ("file_name", S),
)

SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S), ("year", I),
    ("month", I),
)

USERS = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
# Order value of a play: (ts, session_id, item_in_session).
PLAY_ORDER = StructType([StructField("ts", L), StructField("session_id", I), StructField("item_in_session", I)])
# A user table that remembers which plays its names and level came from.
USERS_TRACKED = StructType(USERS.fields + [StructField("first_seen", PLAY_ORDER), StructField("last_seen", PLAY_ORDER)])
SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _struct(
    ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
    ("weekday", I),
)
ARRIVALS = _struct(("year", I), ("month", I), ("state", S), ("origin_country", I), ("visa_type", S))
