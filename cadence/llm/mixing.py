"""Mix sources to target weights by weighted fair queueing.

Every document of a shuffled source gets a virtual finish time: the source's words up to and
including it, divided by the source's target. Sorting all documents by finish time interleaves
the sources in proportion to their targets at every point of the stream, and cutting the
stream at the total budget gives each source its target. A source whose target exceeds its
size is queued again, pass after pass. Documents are sorted by the time at which half of them
is served, so that the cut rounds each source to the nearest document instead of down.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.words import word_count
from cadence.sinks.files import materialize


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most_passes: int = 3
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn, repeating, and share
    ``share`` of all words. No target exceeds ``most_passes`` times its source's size: the
    excess is shared by weight among the others until none is above.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets = share * sum(sizes.values()), {s: 0.0 for s in names if not sizes[s]}
    open_ = [s for s in names if sizes[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most_passes * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(most_passes * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def running_total(df: DataFrame, by: list[str], cell: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` up to this one.

    ``cell`` is a number that never falls along ``order``. Sums for each cell are totalled
    first, so a window only ever holds the rows of one cell, or one row for each cell.
    """
    df = df.withColumn("_cell", cell)
    before = Window.partitionBy(*by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*by, "_cell").agg(F.sum(value).alias("_sum"))
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_cell").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_cell") == F.col("_at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*by, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_within", F.sum(value).over(within)).join(sums, same)
    return out.withColumn(name, F.col("_before") + F.col("_within")).drop("_cell", "_at", "_within", "_before", *[f"_{c}" for c in by])


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most_passes: int = 3, seed: int = 0
) -> DataFrame:
    """The mixed stream: a row for each document and pass taken.

    ``docs`` needs doc_id, source and text. Returns doc_id, source, ``size`` (words),
    ``source_size``, ``target``, ``copy`` (0 in the first pass) and ``finish`` (the position
    in the stream, 0 to 1), plus ``taken``: false for documents and passes past the cut, so
    that every document has at least a row. The order within a source depends on doc_id,
    ``seed`` and, for repeated ids, the size only: reruns agree. Null texts have no words and
    are taken at no cost; a null source is a source of its own; an empty table gives no rows.

    The number of sources must fit the driver; everything else is spread: a source's order is
    cut into cells of about the square root of its rows.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = materialize(sized, "mix-sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in per_source}
    targets = source_targets(sizes, weights, share, most_passes)
    budget, rows = sum(targets.values()), sum(r["n"] for r in per_source)
    cells = max(1, math.isqrt(rows))

    schema = "_source string, source_size long, target double"
    table = docs.sparkSession.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()], schema)
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    queued = sized.withColumn("_draw", draw)
    cell = F.floor((F.shiftright("_draw", 12) + 2.0**51) / 2.0**52 * cells)
    queued = running_total(queued, ["source"], cell, [F.col("_draw"), F.col("doc_id"), F.col("size")], "size", "_queued")
    queued = queued.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_draw")

    passes = F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))
    finish = F.try_divide(F.col("_queued") + F.col("copy") * F.col("source_size"), "target")
    stream = queued.withColumn("copy", passes).withColumn("finish", F.coalesce(finish, F.lit(0.0)))
    stream = stream.withColumn("_half", F.coalesce(F.col("finish") - F.try_divide(F.col("size") / 2, "target"), F.lit(0.0)))
    order = [F.col("_half"), F.col("doc_id"), F.col("copy"), F.col("size")]
    at = F.floor(F.col("_half") * cells)
    stream = running_total(stream.withColumn("_all", F.lit(0)), ["_all"], at, order, "size", "_total")
    # The document that crosses the budget is taken if most of it lies before the cut.
    taken = (F.col("_total") - F.col("size") / 2 <= F.lit(float(budget))) & ((F.col("size") > 0) | (F.col("copy") == 0))
    return stream.withColumn("taken", taken).drop("_all", "_total", "_queued", "_half")
