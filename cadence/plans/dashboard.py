"""A stored daily listening dashboard that grows with each delivery of log files.

Each distinct play is stored once, in the partition of its UTC date. A delivery only reads its
own log lines and the plays from four weeks before its earliest play on, whose figures it can
change; older rows of the dashboard are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import epoch_day
from cadence.plans import star
from cadence.sinks import materialize, read_back, write_table
from cadence.sinks.versions import VersionedTable
from cadence.sources import stage_event_log

PLAYS = schemas._struct(("ts", schemas.L), ("user_id", schemas.I), ("session_id", schemas.I), ("day", schemas.DT))
DASHBOARD = schemas._struct(
    ("day", schemas.DT), ("plays", schemas.L), ("listeners", schemas.L), ("listeners_7_days", schemas.L), ("listeners_28_days", schemas.L)
)
LONGEST = 28


def daily_figures(plays: DataFrame) -> DataFrame:
    """The dashboard of distinct ``plays``: a row for each date from the earliest to the latest.

    A user counts within n days from a date with plays until the next one, n days at most. So
    each such date adds one listener and takes one away again, and listeners are running totals
    over dates: no user's row is copied to the days that it counts for.
    """
    user_days = plays.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    user_days = user_days.withColumn("next", following)
    steps = [F.struct("day", "plays", F.lit(1).alias("listeners"), F.lit(1).alias("week"), F.lit(1).alias("month"))]
    for name, days in (("week", 7), ("month", LONGEST)):
        ends = F.least("next", F.date_add("day", days)).alias("day")
        steps.append(F.struct(ends, F.lit(0).cast("long").alias("plays"), F.lit(0).alias("listeners"), *[F.lit(-(name == other)).cast("int").alias(other) for other in ("week", "month")]))
    sums = [F.sum(c).alias(c) for c in ("plays", "listeners", "week", "month")]
    changes = user_days.select(F.inline(F.array(*steps))).groupBy("day").agg(*sums)
    # One row per date from here on.
    span = plays.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    dates = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("week", "month")}
    return dates.join(changes, "day", "left").select(
        "day", F.coalesce("plays", F.lit(0)).alias("plays"), F.coalesce("listeners", F.lit(0)).alias("listeners"),
        total["week"].alias("listeners_7_days"), total["month"].alias("listeners_28_days"),
    )


class ListeningDashboard:
    """The dashboard stored below ``root``, with the plays that it counts.

    Readers see the dashboard as of the last complete delivery. A delivery that failed can be
    given again: plays that it stored already count once, and its dates are worked out anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.plays_path = spark, f"{root.rstrip('/')}/plays"
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/dashboard", DASHBOARD)

    def read(self) -> DataFrame:
        return self.table.read() if self.table.current else self.spark.createDataFrame([], DASHBOARD)

    def add(self, events_raw: DataFrame) -> None:
        """Bring the dashboard up to date with the log lines of a delivery."""
        self.table.publish(lambda: self._updated(events_raw))

    def _updated(self, events_raw: DataFrame) -> DataFrame:
        plays = star.plays(stage_event_log(events_raw)).where("user_id IS NOT NULL AND ts IS NOT NULL")
        given = materialize(plays.select("ts", "user_id", "session_id", epoch_day(F.col("ts")).alias("day")).distinct(), "given-plays")
        old = self.read()
        first, latest = given.agg(F.min("day")).first()[0], old.agg(F.max("day")).first()[0]
        if first is None:
            return old
        new = given
        if latest is not None:
            stored = read_back(self.spark, self.plays_path, PLAYS).where(F.col("day") >= F.lit(first))
            same = [given[c].eqNullSafe(stored[c]) for c in PLAYS.fieldNames()]
            new = given.join(stored, same, "left_anti")
        # Before the first dashboard there is nothing to keep but what a failed delivery left.
        write_table(new, self.plays_path, "overwrite" if latest is None else "append", ["day"])
        # Dates without plays between the old dashboard and the delivery need rows as well.
        since = first if latest is None else min(first, latest)
        counted = read_back(self.spark, self.plays_path, PLAYS).where(F.col("day") > F.date_sub(F.lit(since), LONGEST))
        return old.where(F.col("day") < F.lit(since)).unionByName(daily_figures(counted).where(F.col("day") >= F.lit(since)))
