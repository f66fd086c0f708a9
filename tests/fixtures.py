"""Hand-written raw rows shared by the tests. All names, songs and times are invented for
the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import RAW_EVENT_LOG, RAW_SONG_FILE

# Catalog: two recordings of one title by one artist, and a third song.
GOLDEN_SONGS = [
    # num_songs, artist_id, lat, lon, location, artist_name, song_id, title, duration, year, file_name
    (1, "A1", None, None, "", "North", "S1", "Tide", 200.1, 0, "song_data/A/A/A/TR1.json"),
    (1, "A1", 10.0, 20.0, "Port, XY", "North", "S2", "Tide", 200.4, 2001, "song_data/A/A/B/TR2.json"),
    (1, "A2", None, None, "", "South", "S3", "Ember", 150.0, 1999, "song_data/B/A/A/TR3.json"),
]


def _event(ts, user, session, item, page, first, level, artist, song, length, auth="Logged In", file_day="2018-12-30"):
    return (
        artist, auth, first, "F" if first else None, item, "Last" if first else None, length, level,
        "Town, XY" if first else None, "PUT", page, 1540000000000.0, session, song, 200, ts,
        "Agent/1.0", user, f"log_data/{file_day[:4]}/{file_day[5:7]}/{file_day}-events.json",
    )


# Events: a play matching two recordings by title and artist, one matching only on rounded
# duration, an unlisted song repeated in a second file, and two non-play rows.
GOLDEN_EVENTS = [
    _event(1546214399500, "1", 10, 0, "NextSong", "Ann", "free", "North", "Tide", 200.1),
    _event(1546214400250, "1", 10, 1, "NextSong", "Anna", "paid", "South", "Ember", 150.2, file_day="2018-12-31"),
    _event(1546214400750, "2", 20, 0, "NextSong", "Bo", "free", "South", "Ember", 170.0, file_day="2018-12-31"),
    _event(1546214460000, "2", 20, 1, "NextSong", "Bo", "free", "West", "Gale", 90.0, file_day="2018-12-31"),
    _event(1546214460000, "2", 20, 1, "NextSong", "Bo", "free", "West", "Gale", 90.0, file_day="2019-01-01"),
    _event(1546214470000, "2", 20, 2, "Home", "Bo", "paid", None, None, None, file_day="2018-12-31"),
    _event(1546214480000, "", 30, 0, "Home", None, "free", None, None, None, auth="Logged Out", file_day="2018-12-31"),
]


def golden_songs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOLDEN_SONGS, RAW_SONG_FILE)


def golden_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOLDEN_EVENTS, RAW_EVENT_LOG)
