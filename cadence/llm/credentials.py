"""Find secrets in texts, and tell live ones from examples by who else has them.

Three patterns find values assigned to a secret's name, access keys and long hexadecimal
numbers. Other words that look like keys are candidates. Of every value the whole corpus is
asked how many owners and repositories hold it: a key that many owners have is an example that
is copied from page to page, one that stays with an owner or a few is likely to work. Candidates
are reported only if they stay with few owners and either look random or are known as the value
of a secret elsewhere.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sinks.files import materialize

# A secret's value, the name of an access key, a hexadecimal number.
KINDS = ("assign", "access", "hex")
NAMES = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Words of 12 characters or more with a letter and a digit, outside of e-mail addresses.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=@-])(?=[+/_.=0-9-]*[A-Za-z])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}+(?!@)")
PIECE = re.compile(r"[A-Za-z0-9+]+")
MIXED = re.compile("[0-9][A-Za-z+]+[0-9]|[A-Za-z][0-9+]+[A-Za-z]")
MENTION = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("looks", pa.string())])
MENTION_SQL = "kind: string, start: long, end: long, value: string, looks: string"


def matches(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every pattern match, by start and then kind."""
    found = []
    if any(name in (low := text.lower()) for name in NAMES) and ("=" in low or ":" in low):
        found += [("assign", *m.span(), m.group(2)) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    found += [("access", *m.span(), m.group()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.group()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda m: (m[1], KINDS.index(m[0])))


def looks_like(value: str) -> str | None:
    """The kind that ``value`` is written like, if a part of 16 characters or more mixes letters
    and digits without much repetition."""
    for piece in PIECE.findall(value):
        if len(piece) >= 16 and MIXED.search(piece):
            shares = [n / len(piece) for n in Counter(piece).values()]
            if -sum(p * math.log2(p) for p in shares) >= 3:
                return "hex" if not piece.strip("0123456789abcdefABCDEF") else "access" if piece.isupper() else "assign"
    return None


def candidates(text: str, found: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and value of words like keys that overlap no pattern match."""
    at, reached = 0, 0
    for m in CANDIDATE.finditer(text):
        value = m.group().rstrip(".=-")
        start, end = m.start(), m.start() + len(value)
        while at < len(found) and found[at][1] < end:
            reached, at = max(reached, found[at][2]), at + 1
        if reached <= start and len(value) >= 12:
            yield start, end, value


def scan(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One pass over all whole texts: ``row`` (a number for each row), doc_id, owner and
    repository (hashed), and ``mentions`` of secrets and candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(4).to_pylist():
                found = matches(text)
                spans = [{"kind": k, "start": a, "end": b, "value": v, "looks": None} for k, a, b, v in found]
                spans += [{"kind": None, "start": a, "end": b, "value": v, "looks": looks_like(v)} for a, b, v in candidates(text, found)]
                rows.append(spans)
            yield pa.record_batch([*batch.columns[:4], pa.array(rows, pa.list_(MENTION))], ["row", "doc_id", "owner", "repository", "mentions"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    keys = F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), *keys, text)
    return rows.mapInArrow(run, f"row long, doc_id long, owner long, repository long, mentions array<struct<{MENTION_SQL}>>")


def ownership(mentions: DataFrame) -> DataFrame:
    """For each value: how many owners and repositories hold it, and the kind that a pattern
    gives it anywhere. Repeats are dropped before each shuffle, so a value that is everywhere
    costs each task a row per repository."""
    held = mentions.groupBy("value", "owner", "repository").agg(F.min("kind").alias("kind"))
    owners = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.min("kind").alias("kind"))
    return owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.min("kind").alias("known_as"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, most_owners: int = 6) -> DataFrame:
    """Secrets in each whole text of ``docs`` (doc_id, text, and what ``owner`` and
    ``repository`` are made of).

    Returns a row for each row: doc_id and ``spans``, an array of kind, start and end (code
    points, end exclusive), ``matched`` (found by a pattern), ``owners`` and ``repositories``
    that hold the value, and ``live`` (no more than ``most_owners`` do), by start and then kind.
    Pattern matches are always reported, other candidates only if live.

    Null texts are empty and have no spans. A missing owner is an owner like any other, and rows
    that repeat a doc_id are judged each on its own. An empty table gives no rows.
    """
    scanned = materialize(scan(docs, owner, repository), "secrets")
    each = scanned.select("row", "owner", "repository", F.explode("mentions").alias("m")).select("row", "owner", "repository", "m.*")
    each = each.withColumn("value", F.sha2("value", 256))
    judged = each.join(materialize(ownership(each), "secret-owners"), "value").withColumn("live", F.col("owners") <= most_owners)
    judged = judged.withColumn("matched", F.col("kind").isNotNull()).withColumn("kind", F.coalesce("kind", "known_as", "looks"))
    judged = judged.where("matched OR live AND kind IS NOT NULL")
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place"), "end", "kind", "matched", "owners", "repositories", "live")
    found = judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    both = scanned.select("row", "doc_id").join(found, "row", "left")
    parts = ("kind", "start", "end", "matched", "owners", "repositories", "live")
    return both.select("doc_id", F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(*[s[p].alias(p) for p in parts])).alias("spans"))
