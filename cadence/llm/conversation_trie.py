"""The prefix trie of all conversations: which openings are shared, by whom, and what that saves.

Each conversation is a path of turn digests. The paths are sorted over the cluster by range, so
that a node's conversations lie side by side. The first path of each range is a splitter, and
the trie of the splitters is broadcast: only its nodes can have conversations in two ranges.
Every range finishes all its other nodes in one pass over its sorted paths. Of the splitters'
nodes it gives partial counts, which are added up by node and then, in one short pass, along
the splitters' trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sinks.files import materialize

STEP = 16  # bytes of a turn's digest
IDS_PER_ROW = 4096
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("ends_sha256", pa.string())])
# A node of the splitters' trie is named by the first splitter that has it, and its depth.
PART = pa.schema([*NODE, ("splitter", pa.int64()), ("level", pa.int64()), ("last_bytes", pa.int64()), ("ends", pa.string())])
SQL_TYPES = {pa.int64(): "long", pa.string(): "string"}


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SQL_TYPES[f.type]}" for f in schema)


@dataclass
class Node:
    """An open node: counts so far, and its finished children, which wait for its smallest id."""

    name: tuple[int, int] | None
    last_bytes: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[str] = field(default_factory=list)
    digest: object = None
    children: list[dict] = field(default_factory=list)

    def ended(self) -> str:
        return (self.digest or hashlib.sha256()).hexdigest()


def splitter_names(paths: list[bytes]) -> list[list[int]]:
    """For each splitter path, in order, and each depth: the first splitter with that node."""
    names: list[list[int]] = []
    for at, path in enumerate(paths):
        shared = common_turns(path, paths[at - 1]) if at else -1
        names.append([*(names[-1][: shared + 1] if at else []), *[at] * (len(path) // STEP - shared)])
    return names


def common_turns(a: bytes, b: bytes) -> int:
    """The number of turns that two paths share from their start."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * STEP] == b[: middle * STEP] else (low, middle - 1)
    return low


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text), with its turns as
    an array: by turn, a missing one first, then by role and text. Nulls in these are empty."""
    row = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_digest(turn: Column) -> Column:
    """32 hexadecimal digits for a turn's role and text; the role's length keeps them apart."""
    role, text = (F.coalesce(turn[part].cast("string"), F.lit("")) for part in ("role", "text"))
    return F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * STEP)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of ``conversations`` (conv_id, ``turns``: array of role and text).

    A node stands for the sequence of its first ``depth`` turns; the root, at depth 0, for none.
    Returns a row for each: conv_id (the smallest of the conversations that start so), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children at
    or below it), saved_tokens (over these nodes, the UTF-8 bytes of the last text times the
    conversations beyond the first) and ends_sha256 (SHA-256 of the ascending ids, joined by
    commas, of the conversations that end there).

    Null roles and texts are empty, null or empty ``turns`` end at the root. Rows without a
    conv_id are left out; rows that repeat one count as often as they occur. An empty table
    gives no rows. A conversation must fit into a task's memory as 20 bytes a turn.
    """
    turns = F.coalesce("turns", F.array())
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"].cast("string")), F.lit(0))).alias("sizes"),
    )
    # The range borders are sampled first; stored paths spare a second reading of the texts.
    ranged = materialize(paths, "conversation-paths").repartitionByRange("path", "conv_id").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "conversation-ranges")
    first = ranged.groupBy("range").agg(F.min("path").alias("path")).orderBy("range").collect()
    if not first:
        return conversations.sparkSession.createDataFrame([], ddl(NODE))
    # The root has a splitter of its own, so that it is in the splitters' trie of a single range too.
    splitters = [b"", *(bytes(row.path) for row in first[1:])]
    ranges = {row["range"]: at for at, row in enumerate(first)}
    dealt = ranged.repartitionById(first[-1]["range"] + 1, "range").sortWithinPartitions("path", "conv_id")
    parts = materialize(dealt.mapInArrow(finish_ranges(splitters, ranges), ddl(PART)), "conversation-nodes")

    skeleton = materialize(roll_up(parts.where("last_bytes IS NOT NULL")), "splitter-nodes")
    names = skeleton.select("splitter", "level", F.col("conv_id").alias("above"))
    below = parts.where("last_bytes IS NULL AND splitter IS NOT NULL").join(names, ["splitter", "level"])
    done = parts.where("last_bytes IS NULL AND splitter IS NULL").select(*NODE.names)
    return done.union(below.withColumn("parent_conv_id", F.col("above")).select(*NODE.names)).union(skeleton.select(*NODE.names))


def finish_ranges(splitters: list[bytes], ranges: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over the sorted paths of one range that yields three sorts of rows: finished
    nodes, finished nodes whose parent is named in ``splitter`` and ``level`` as its smallest id
    isn't known yet, and the range's part of each node of the splitters' trie (``last_bytes``
    is set), with its ids in ``ends``."""
    names = splitter_names(splitters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        open_nodes: list[Node] = []
        before = b""

        def close() -> None:
            node = open_nodes.pop()
            above = open_nodes[-1] if open_nodes else None
            if node.name:
                out.extend(part_rows(node))
                return
            node.n_leaves += not node.n_children
            node.saved_tokens += (node.n_convs - 1) * node.last_bytes
            row = {c: getattr(node, c) for c in ("conv_id", *COUNTS)} | {"depth": len(open_nodes), "ends_sha256": node.ended()}
            out.extend(child | {"parent_conv_id": node.conv_id} for child in node.children)
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved_tokens += node.saved_tokens
            if above.name:
                out.append(row | dict(zip(("splitter", "level"), above.name, strict=True)))
            else:
                above.children.append(row)

        for batch in batches:
            at, ids, paths, sizes = (batch.column(name) for name in ("range", "conv_id", "path", "sizes"))
            for k in range(len(batch)):
                conv_id, path, last_bytes = ids[k].as_py(), paths[k].as_py(), sizes[k].as_py()
                here = ranges[at[k].as_py()]
                shared = common_turns(before, path)
                while len(open_nodes) > shared + 1:
                    close()
                if len(open_nodes) <= len(last_bytes):
                    near = [(common_turns(path, splitters[s]), s) for s in (here, here + 1) if s < len(splitters)]
                    deepest, of = max(near)
                    for depth in range(len(open_nodes), len(last_bytes) + 1):
                        name = (names[of][depth], depth) if depth <= deepest else None
                        open_nodes.append(Node(name, last_bytes[depth - 1] if depth else 0))
                for node in open_nodes:
                    node.n_convs += 1
                    node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
                end = open_nodes[-1]
                if end.name:
                    end.ends.append(str(conv_id))
                    if len(end.ends) == IDS_PER_ROW:
                        out.append(ids_row(end))
                elif end.digest:
                    end.digest.update(f",{conv_id}".encode())
                else:
                    end.digest = hashlib.sha256(str(conv_id).encode())
                before = path
            yield pa.RecordBatch.from_pylist(out, PART)
            out.clear()
        while open_nodes:
            close()
        yield pa.RecordBatch.from_pylist(out, PART)

    return run


def ids_row(node: Node) -> dict:
    """The ids gathered at a node of the splitters' trie, which are cleared; ``conv_id`` is the
    first, so that such rows can be put in order."""
    row = dict(zip(("splitter", "level"), node.name, strict=True)) | {"conv_id": int(node.ends[0]), "last_bytes": node.last_bytes, "ends": ",".join(node.ends)}
    node.ends.clear()
    return row


def part_rows(node: Node) -> Iterator[dict]:
    if node.ends:
        yield ids_row(node)
    yield dict(zip(("splitter", "level"), node.name, strict=True)) | {c: getattr(node, c) for c in ("conv_id", "last_bytes", *COUNTS)}


def roll_up(parts: DataFrame) -> DataFrame:
    """The nodes of the splitters' trie, from the ranges' parts of them."""
    key = ["splitter", "level"]
    counted = parts.where("ends IS NULL").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.max("last_bytes").alias("last_bytes"), *[F.sum(c).alias(c) for c in COUNTS])
    # Rows of ids reach the task of their node in order and are hashed as they pass.
    listed = parts.where("ends IS NOT NULL").select(*key, "conv_id", "ends").repartition(*key).sortWithinPartitions(*key, "conv_id")
    nodes = counted.join(listed.mapInArrow(hash_ids, "splitter long, level long, ends_sha256 string"), key, "left")
    # One row for each splitter and depth at most, so one task holds them whatever the corpus.
    return nodes.repartition(1).sortWithinPartitions(*key).mapInArrow(add_up, f"{ddl(NODE)}, splitter long, level long")


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows of one node."""
    name, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"splitter": name[0], "level": name[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for r in batch.to_pylist():
            if (r["splitter"], r["level"]) == name:
                digest.update(b",")
            else:
                if name:
                    yield row()
                name, digest = (r["splitter"], r["level"]), hashlib.sha256()
            digest.update(r["ends"].encode())
    if name:
        yield row()


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each node's counts to its parent's. By splitter and depth, a parent comes before its
    children, and a node is complete once one of no greater depth follows."""
    schema = pa.schema([*NODE, ("splitter", pa.int64()), ("level", pa.int64())])
    path: list[dict] = []

    def close() -> dict:
        node = path.pop()
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["last_bytes"]
        if path:
            path[-1]["n_children"] += 1
            path[-1]["n_leaves"] += node["n_leaves"]
            path[-1]["saved_tokens"] += node["saved_tokens"]
        return node

    for batch in batches:
        done = []
        for node in batch.to_pylist():
            while len(path) > node["level"]:
                done.append(close())
            node["depth"] = node["level"]
            node["parent_conv_id"] = path[-1]["conv_id"] if path else None
            node["ends_sha256"] = node["ends_sha256"] or hashlib.sha256().hexdigest()
            path.append(node)
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([close() for _ in range(len(path))], schema)
