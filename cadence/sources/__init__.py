"""Readers for every raw input, each with a declared schema, and the typed staging steps."""

from cadence.sources.arrivals import read_city_demographics, read_monthly_extracts
from cadence.sources.event_csv import read_event_csv, stage_event_csv
from cadence.sources.event_log import read_event_log, read_event_log_month, stage_event_log
from cadence.sources.staging import cast_to_schema, read_json_paths
from cadence.sources.manifest import file_manifest
from cadence.sources.song_catalog import read_song_files, stage_song_catalog
from cadence.sources.tables import read_table

__all__ = [
    "cast_to_schema",
    "read_event_log_month",
    "read_json_paths",
    "file_manifest",
    "read_city_demographics",
    "read_event_csv",
    "read_event_log",
    "read_monthly_extracts",
    "read_song_files",
    "read_table",
    "stage_event_csv",
    "stage_event_log",
    "stage_song_catalog",
]
