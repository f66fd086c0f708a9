"""Bulk load of raw JSON log lines into the typed staging table, with a reject channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.sinks import intermediates_removed, materialize, read_back, write_table
from cadence.sources.event_log import stage_event_log

REJECTED = schemas._struct(("line", schemas.S), ("file_name", schemas.S), ("reject_reason", schemas.S))


def _parsed(line: Column) -> dict[str, Column]:
    """The raw log columns of a JSON line by field name, and why it can't be loaded."""
    # The parser ignores what follows a complete value; as an array's element it can't be missed.
    value = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    fields = {f.name: F.try_variant_get(value, f"$[0].{f.name}", f.dataType.simpleString()) for f in schemas.RAW_EVENT_LOG if f.name != "file_name"}
    one = F.schema_of_variant(value).startswith("ARRAY<OBJECT") & F.try_variant_get(value, "$[1]", "variant").isNull()
    whole = F.coalesce(one & F.rtrim(line).endswith("}"), F.lit(False))
    ts = F.try_variant_get(value, "$[0].ts", "string")
    reason = F.when(~whole, "malformed").when(ts.isNotNull() & ~ts.rlike(r"^[+-]?[0-9]+\z"), "bad_value")
    return {**fields, "reject_reason": reason}


@intermediates_removed()
def load_log_lines(spark: SparkSession, lines: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Load ``lines`` (line, file_name) into the staging table, replacing it.

    Fields fill the columns of :func:`stage_event_log` by name, in any order; absent ones give
    null, unknown ones are ignored. A line that isn't one complete JSON object ('malformed') or
    whose ``ts`` isn't an integer ('bad_value') goes unchanged to the quarantine table, with its
    file and reason. The lines are parsed once. Returns a row per line, read from both tables:
    the staging columns, null for rejected lines but for ``file_name``, and ``reject_reason``.
    """
    parsed = materialize(lines.select("line", "file_name", *[c.alias(name) for name, c in _parsed(F.col("line")).items()]), "log-lines")
    write_table(stage_event_log(parsed.where("reject_reason IS NULL")), staging_path)
    write_table(parsed.where("reject_reason IS NOT NULL").select(*REJECTED.fieldNames()), quarantine_path)
    loaded = read_back(spark, staging_path, schemas.STAGED_EVENTS).withColumn("reject_reason", F.lit(None).cast("string"))
    rejected = read_back(spark, quarantine_path, REJECTED).drop("line")
    return loaded.unionByName(rejected, allowMissingColumns=True)
