"""cadence: Spark jobs that turn raw music-streaming event logs, a song catalog, daily CSV
event files, monthly arrival extracts and city statistics into analysis-ready tables.

Subpackages:
  sources    -- explicit-schema readers and typed staging of every raw input
  functions  -- column expressions (time conversion, casts, sentinels, rounding)
  operators  -- generic DataFrame operators (per-key picks, surrogate keys, merges, checks)
  plans      -- the star schema, keyed play tables, arrivals mart and their reports
  sinks      -- table writers (replace, append, partition refresh, clustered, quoted CSV)
  streaming  -- incremental loads driven by Structured Streaming
  queries    -- one runner per named query, taking (spark, tables_dir)
"""

__all__ = ["session", "schemas", "queries"]
