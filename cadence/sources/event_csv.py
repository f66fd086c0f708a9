"""Daily CSV event files: all text, header line, doubled quotes inside values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import decimal_int, empty_as_null, exp_text_to_long
from cadence.schemas import RAW_EVENT_CSV
from cadence.sources._files import with_source_name


def read_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` file below ``folder`` as text (header skipped, ``""`` unescaped).

    Missing values stay empty strings, as the files hold them. A trailing eighteenth
    column, when present, names the row's source file; otherwise the file's own path does.
    """
    df = (
        spark.read.schema(RAW_EVENT_CSV)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    return with_source_name(df, folder)


def stage_event_csv(raw: DataFrame) -> DataFrame:
    """Cast the text rows once to typed rows: empty text is null, integers and decimals are
    parsed, ``ts``/``registration`` are read from exponent form as whole milliseconds."""
    t = {c: empty_as_null(F.col(c)) for c in raw.columns}
    return raw.select(
        t["artist"].alias("artist"),
        t["auth"].alias("auth"),
        t["firstName"].alias("first_name"),
        t["gender"].alias("gender"),
        decimal_int(t["itemInSession"]).alias("item_in_session"),
        t["lastName"].alias("last_name"),
        t["length"].try_cast("double").alias("length"),
        t["level"].alias("level"),
        t["location"].alias("location"),
        t["method"].alias("method"),
        t["page"].alias("page"),
        exp_text_to_long(t["registration"]).alias("registration"),
        decimal_int(t["sessionId"]).alias("session_id"),
        t["song"].alias("song"),
        decimal_int(t["status"]).alias("status"),
        exp_text_to_long(t["ts"]).alias("ts"),
        decimal_int(t["userId"]).alias("user_id"),
        F.col("file_name"),
    )
