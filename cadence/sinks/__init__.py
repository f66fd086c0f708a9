"""Table writers: replace, append, partition refresh, versioned switch, clustered and CSV."""

from cadence.sinks.files import (
    create_namespace,
    create_table,
    intermediates_removed,
    materialize,
    publish_version,
    read_back,
    write_clustered,
    write_csv_quoted,
    write_table,
)

__all__ = [
    "create_namespace",
    "create_table",
    "intermediates_removed",
    "materialize",
    "publish_version",
    "read_back",
    "write_clustered",
    "write_csv_quoted",
    "write_table",
]
