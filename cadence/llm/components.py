"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadence.sinks.files import materialize


def connected_components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns a and b (long); null ends and links of a node with itself are
    ignored, repeats are harmless. Returns ``node`` and ``component``, a row for each node
    that has a link to another one.

    Each round first links every node's larger neighbours, then its smaller ones, to the
    smallest node near it, until every node hangs directly on its component's smallest. A
    node's neighbours are never gathered: rounds are grouped minima and joins. The minima are
    stored before they are joined back, which lets Spark split a node with very many links over
    tasks. Rounds grow with the logarithm of the graph's size.
    """
    edges, state = _stored(_downwards(links.select("a", "b")))
    for _ in range(most_rounds):
        if not state[0]:
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        least = materialize(least, "least-neighbours")
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = materialize(_downwards(far), "far-links")
        near = far.join(materialize(far.groupBy("a").agg(F.min("b").alias("m")), "least-links"), "a")
        near = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        before = state
        edges, state = _stored(_downwards(near))
        if state == before:
            break
    else:
        raise RuntimeError(f"components didn't settle in {most_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written to the shared folder, with their number and a digest of them all."""
    seen = Observation()
    digest = F.bit_xor(F.xxhash64("a", "b")).alias("digest")
    stored = materialize(links.observe(seen, F.count(F.lit(1)).alias("n"), digest), "links")
    return stored, (seen.get["n"], seen.get["digest"])


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
