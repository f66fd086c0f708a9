"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals unit vectors to inverted lists; the rest of each vector is coded per
subspace. A query looks into every list that can hold a vector within reach of it, which the
planes between list centres decide without loss. There it sums table entries for the codes of
each member, drops members that are out of reach even if their code errs as much as it can, and
computes the exact cosine of the others.

Members and queries of a list travel in blocks, so a list of any size is spread over tasks.
A block reports counts and one link per vector instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.sinks.files import materialize


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centres of the rows of ``x``."""
    draw = np.random.default_rng(1)
    centres = x[draw.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        count = np.bincount(own, minlength=len(centres))
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


class Quantiser:
    """List centres and subspace code books, fitted on the rows of ``sample``."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int, codes: int):
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), subspaces)
        self.books = [k_means(rest[:, p], codes) for p in self.parts]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, the codes and the coding error of each row."""
        own = nearest(x, self.centres)
        rest = x - self.centres[own]
        codes = np.stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        coded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)
        return own, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and lists that can hold a vector within ``reach`` of them."""
        squares = (self.centres**2).sum(axis=1)
        far = (x**2).sum(axis=1)[:, None] + squares[None] - 2 * x @ self.centres.T
        own = self.centres[far.argmin(axis=1)]
        gap = np.sqrt(np.maximum((own**2).sum(axis=1)[:, None] + squares[None] - 2 * own @ self.centres.T, 0))
        beyond = (far - far.min(axis=1)[:, None]) / np.maximum(2 * gap, 1e-12)
        return np.nonzero(beyond <= reach + 1e-6)

    def distances(self, x: np.ndarray, list_: int, codes: np.ndarray) -> np.ndarray:
        """From each row of ``x`` to each coded member of a list, by table lookup."""
        rest = x - self.centres[list_]
        total = np.zeros((len(x), len(codes)))
        for i, (p, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = ((rest[:, None, p] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def block_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Few pairs of ids that connect what a matrix of links between two id lists connects."""
    out, open_ = [], linked.any(axis=1)
    while open_.any():
        first = int(open_.argmax())
        own, new = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
        new[first] = True
        reached = np.zeros(len(columns), bool)
        while new.any():
            own |= new
            reached |= linked[new].any(axis=0)
            new = linked[:, reached].any(axis=1) & ~own
        hub = int(rows[first])
        out += [(int(i), hub) for i in np.concatenate([rows[own], columns[reached]]) if i != hub]
        open_ &= ~own
    return out


def by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows for each length of their vectors, which are in the third column."""
    length = rows.column(2).value_lengths().to_numpy()
    for width in np.unique(length):
        yield int(width), rows.filter(pa.array(length == width))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 16384, lists: int = 16, subspaces: int = 8, codes: int = 64, block: int = 1024
) -> DataFrame:
    """Group vectors of the same label and length by cosine similarity.

    ``vectors`` has vec_id, embedding (array of numbers) and label. Returns a row for each
    row: vec_id, ``n_links`` (other vectors with a cosine of at least ``cosine``, in double
    precision), ``component_id`` (the smallest vec_id reachable over links, itself included)
    and ``kept`` (whether that is its own).

    Vectors that are null or zero or hold a null, an infinity or NaN, and those with a null
    label or vec_id, are linked with nothing. Rows that repeat a vec_id aren't linked with each
    other; the links of a vec_id are those of all its rows, and each row counts for its
    neighbours. An empty table gives no rows. Each length has a quantiser
    and lists of its own, for which the table is read once more. ``sample_rows`` bounds what a
    quantiser is fitted on; every vector is coded and searched.
    A query is copied to about half of the ``lists`` within its reach, since two lists meet once;
    those are a constant share of all, so more lists compare little less and copy more.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), values.alias("embedding"))
    widths = sorted(r["n"] for r in usable.select(F.size("embedding").alias("n")).distinct().collect())
    if not widths:
        alone = F.col("vec_id").cast("long")
        return vectors.select(alone.alias("vec_id"), F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    # Numbers travel as narrow as they came; cosines are taken in double precision.
    number = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def unit(batch_column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = batch_column.flatten().to_numpy().reshape(-1, width)
        scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
        return raw, scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))

    quantisers, first_list, homes = {}, {}, []
    for width in widths:
        alike = usable.where(F.size("embedding") == width)
        sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
        _, sample = unit(sample.column(0).combine_chunks(), width)
        quantisers[width] = Quantiser(sample, max(1, min(lists, len(sample) // 16)), min(subspaces, width), codes)
        # Lists are numbered over all lengths, so vectors of different lengths never share one.
        first_list[width] = len(homes)
        homes += [(width, i) for i in range(len(quantisers[width].centres))]
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, 1024) for batch in batches for at in range(0, batch.num_rows, 1024))
        for width, part in (found for rows in slices for found in by_length(rows)):
            raw, x = unit(part.column(2), width)
            own, code, error = quantisers[width].encode(x)
            query, list_ = quantisers[width].probes(x, reach)
            # Of two lists, vectors of one visit the other: the smaller one's if both are even or odd.
            home = own[query]
            goes = np.where((home + list_) % 2 == 0, home <= list_, home >= list_)
            query, list_, visits = query[goes], list_[goes], (home != list_)[goes]
            packed = pa.array([r.tobytes() for r in raw.astype(number)], pa.binary())
            codes_ = pa.array([r.tobytes() for r in code], pa.binary())
            for query_side, row, to, visit in ((False, np.arange(len(x)), own, np.zeros(len(x), bool)), (True, query, list_, visits)):
                take = pa.array(row)
                columns = [part.column(0).take(take), part.column(1).take(take), pa.array((to + first_list[width]).astype(np.int32))]
                columns += [pa.array(np.full(len(row), query_side)), packed.take(take), codes_.take(take), pa.array(error[row]), pa.array(visit)]
                yield pa.record_batch(columns, ["vec_id", "label", "list", "query", "raw", "codes", "error", "visits"])

    schema = "vec_id long, label string, list int, query boolean, raw binary, codes binary, error double, visits boolean"
    coded = materialize(usable.mapInArrow(encode, schema), "vector-codes")
    sizes = coded.groupBy("label", "list", "query").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = coded.join(sizes, ["label", "list", "query"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    item = F.struct("vec_id", "raw", "codes", "error", "visits")
    grouped = dealt.groupBy("label", "list", "query", "block").agg(F.collect_list(item).alias("rows"))
    queries = grouped.where("query").select("label", "list", F.col("rows").alias("queries"))
    members = grouped.where("NOT query").select("label", "list", F.col("rows").alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                width, list_ = homes[batch.column(0)[i].as_py()]
                sides = []
                for k in (1, 2):
                    ids, raw, code, error, visits = batch.column(k)[i].values.flatten()
                    raw = np.frombuffer(b"".join(raw.to_pylist()), number).astype(float).reshape(-1, width)
                    code = np.frombuffer(b"".join(code.to_pylist()), np.uint8).reshape(len(raw), -1)
                    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
                    sides.append((np.asarray(ids), scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True)), code, np.asarray(error), visits.to_numpy(zero_copy_only=False)))
                (a, x, _, _, visits), (b, y, code, error, _) = sides
                near = quantisers[width].distances(x, list_, code) - error[None] <= reach
                row, column = np.nonzero(near & (a[:, None] != b[None]))
                linked = np.zeros(near.shape, bool)
                for part in np.array_split(np.arange(len(row)), len(row) // 65536 + 1):
                    exact = np.einsum("ij,ij->i", x[row[part]], y[column[part]])
                    linked[row[part], column[part]] = exact >= cosine
                # Members of one list look for each other from both sides, those of two lists from one.
                counts = ((a, linked.sum(axis=1)), (b, linked[visits].sum(axis=0)))
                found = [(int(v), int(n), None) for ids, count in counts for v, n in zip(ids, count, strict=True) if n]
                found += [(v, 0, hub) for v, hub in block_links(linked, a, b)]
                columns = zip(*found, strict=True) if found else ((), (), ())
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["vec_id", "n", "hub"])

    pairs = queries.join(members, ["label", "list"]).select("list", "queries", "members")
    found = materialize(pairs.mapInArrow(search, "vec_id long, n long, hub long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("hub IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )
