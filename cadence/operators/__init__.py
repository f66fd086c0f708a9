"""Generic DataFrame operators: per-key picks, surrogate keys, merges, checks and top-k."""

from cadence.operators.keys import surrogate_key
from cadence.operators.merge import insert_ignore, upsert_columns, upsert_rows
from cadence.operators.pick import pick_per_key
from cadence.operators.project import preview, project_positional, project_rename
from cadence.operators.quality import (
    DataQualityError,
    column_violations,
    count_check,
    duplicate_keys,
    nonempty_report,
    run_gate,
)
from cadence.operators.topk import top_k

__all__ = [
    "DataQualityError",
    "column_violations",
    "count_check",
    "duplicate_keys",
    "insert_ignore",
    "pick_per_key",
    "preview",
    "project_positional",
    "project_rename",
    "run_gate",
    "surrogate_key",
    "top_k",
    "upsert_columns",
    "upsert_rows",
]
