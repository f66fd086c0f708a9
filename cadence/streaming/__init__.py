"""Incremental loads over arriving log files, driven by Structured Streaming."""

from cadence.streaming.incremental import (
    read_hourly_plays,
    read_songplays,
    read_users,
    start_hourly_plays_stream,
    start_songplays_stream,
    start_users_stream,
)

__all__ = [
    "read_hourly_plays",
    "read_songplays",
    "read_users",
    "start_hourly_plays_stream",
    "start_songplays_stream",
    "start_users_stream",
]
