"""Find personal data by patterns, and more of it by the contexts that the patterns reveal.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers. These are
the seeds of a bootstrap: the words before and after a seed are a context, and a context that
mostly surrounds known identifiers vouches for unknown values in it that are written alike.
Contexts and values form a graph that Spark scores in rounds: a context by its known values, a
value by its contexts. Values that reach the threshold count as known from then on, and are
reported beside the seeds.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sinks.files import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind changes no match, but spares a new start at every digit of a long number.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")
# Values without a pattern of their own: words with at least four digits or an @ sign inside,
# and groups of digits joined by spaces, brackets, dots or hyphens, four digits or more in all.
UNKNOWN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*(?:[0-9][^0-9\x20\x09-\x0D]*){4}[^\x20\x09-\x0D]*")
WITH_AT = re.compile(r"(?<![^\x20\x09-\x0D])[^@\x20\x09-\x0D]+@[^\x20\x09-\x0D]+")
IN_BRACKETS = r"\(\+?[0-9]+(?:[\x20.-][0-9]+)*\)"
# From the start of a word, or after a sign that ends a label, to the end of a word. A dot and a
# space end a sentence and join nothing.
GROUPS = re.compile(
    r"(?<![^\x20\x09-\x0D\"'(\[:;=])(?<![0-9][:;=(])(?=[+(0-9])\+?(?=[(0-9])"
    rf"(?:(?:\x20*-\x20*|\x20+|\.)?(?:{IN_BRACKETS}|(?<![0-9])[0-9]+))+"
    r"(?=[.,;:!?\"')\]]*(?:[\x20\x09-\x0D]|$))"
)
# No kind has more digits. Longer runs are rows of numbers, whose words are values of their own.
MOST_DIGITS = 19
PUNCTUATION = ".,;:!?\"'()[]"
# How a value must be written to be taken for an unknown one of a kind.
LOOKS = {"email": r"[\w\p{L}.%+-]+@.+", "ip": r"[0-9.:]+", "card": r"[0-9\x20-]+", "phone": r"[(]?\+?[0-9()\x20.-]+"}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
MENTION = pa.struct([*SPAN, ("value", pa.string()), ("before", pa.string()), ("after", pa.string())])
SPAN_SQL = "kind: string, start: long, end: long"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(double[int(d)] for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL`` from left to right, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def seeds(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every pattern match, by start and then kind."""
    found = [("email", *span) for span in emails(text)]
    tests: tuple[tuple[str, re.Pattern[str], Callable[[str], bool]], ...] = (
        ("ip", IP, lambda m: all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.split("."))),
        ("card", CARD, lambda m: 14 <= len(d := NOT_DIGIT.sub("", m)) <= 19 and luhn(d)),
        ("phone", PHONE, lambda m: 10 <= len(NOT_DIGIT.sub("", m)) <= 15),
    )
    for kind, pattern, passes in tests:
        found += [(kind, *m.span()) for m in pattern.finditer(text) if passes(m.group())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def unknown_values(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the values in ``text`` that may be personal data and overlap no seed."""
    seeded = sorted((a, b) for _, a, b in found)
    words = list(WITH_AT.finditer(text)) if "@" in text else []
    out, free = [], 0
    if any(c in text for c in "0123456789"):
        words += UNKNOWN.finditer(text)
        for start, end in [*seeded, (len(text), len(text))]:
            for m in GROUPS.finditer(text, free, start) if free < start else ():
                value, (a, b) = m.group(), m.span()
                if value[0] == "(" and value.find(")") == len(value) - 1:
                    a, b = a + 1, b - 1
                if (" " in value or "(" in value) and 4 <= len(NOT_DIGIT.sub("", value)) <= MOST_DIGITS:
                    out.append((a, b))
            free = max(free, end)
    taken, at, reached = sorted(seeded + out), 0, 0
    # A word with digits and an @ sign is found twice.
    for start, end in sorted({m.span() for m in words}):
        while at < len(taken) and taken[at][0] < end:
            reached, at = max(reached, taken[at][1]), at + 1
        word = text[start:end]
        if reached <= start and word.strip(PUNCTUATION):
            first = end - len(word.lstrip(PUNCTUATION))
            out.append((first, first + len(word.strip(PUNCTUATION))))
    return sorted(out)


def mentions(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and unknown values with the words before and after them, in lower case. Of a word
    that holds several values, each has the part up to the next one."""
    spans: list[tuple[str | None, int, int]] = [*found, *((None, *span) for span in unknown_values(text, found))]
    if not spans:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    starts, ends = [a for a, _ in words], [b for _, b in words]
    edges = sorted({x for _, a, b in spans for x in (a, b)})
    out = []
    for kind, start, end in spans:
        i, j = bisect_left(starts, start) - 1, bisect_right(ends, end)
        k, m = bisect_left(edges, start) - 1, bisect_right(edges, end)
        before = text[max(starts[i], edges[k] if k >= 0 else 0) : min(ends[i], start)] if i >= 0 else ""
        after = text[max(starts[j], end) : min(ends[j], edges[m] if m < len(edges) else len(text))] if j < len(words) else ""
        out.append({"kind": kind, "start": start, "end": end, "value": text[start:end], "before": before.lower(), "after": after.lower()})
    return out


def scan(docs: DataFrame) -> DataFrame:
    """One pass over all whole texts: doc_id, ``digest`` of the text, ``seeds``, ``mentions``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds(t.as_py()) for t in batch.column(1)]
            near = [mentions(t.as_py(), f) for t, f in zip(batch.column(1), found, strict=True)]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in f] for f in found]
            columns = [pa.array(spans, pa.list_(SPAN)), pa.array(near, pa.list_(MENTION))]
            yield pa.record_batch([batch.column(0), batch.column(2), *columns], ["doc_id", "digest", "seeds", "mentions"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("digest"))
    more = f"{SPAN_SQL}, value: string, before: string, after: string"
    return texts.mapInArrow(run, f"doc_id long, digest long, seeds array<struct<{SPAN_SQL}>>, mentions array<struct<{more}>>")


def bootstrap(found: DataFrame, threshold: float, least_values: int) -> DataFrame:
    """``value`` and ``kind`` of unknown values that their contexts vouch for.

    ``found`` has the columns of a mention. A context is the word on either side together with
    the side, or both words. It counts if at least ``least_values`` different values of one kind
    are known in it, seeds or values accepted in an earlier round, and is trusted by their share
    of all its values. The rounds end when one accepts no more values.
    """
    sides = F.array(
        F.when(F.col("before") != "", F.concat(F.lit("<"), "before")),
        F.when(F.col("after") != "", F.concat(F.lit(">"), "after")),
        F.when((F.col("before") != "") & (F.col("after") != ""), F.concat_ws(" ", "before", "after")),
    )
    looks = F.array_compact(F.array(*[F.when(F.col("value").rlike(f"^(?:{looks})$"), F.lit(kind)) for kind, looks in LOOKS.items()]))
    edges = found.select("kind", looks.alias("looks"), F.xxhash64("value").alias("value"), F.explode(F.array_compact(sides)).alias("context")).distinct()
    # Contexts of fewer values can't count in any round. What is joined to the edges is stored
    # first, so that a context or value with very many of them can be split over tasks.
    several = edges.groupBy("context").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= least_values)
    edges = materialize(edges.join(materialize(several.select("context"), "shared-contexts"), "context"), "contexts")

    accepted, count = edges.select("value", F.lit("").alias("as")).limit(0), 0
    while True:
        known = edges.join(accepted, "value", "left").withColumn("kind", F.coalesce("kind", "as"))
        kinds = known.groupBy("context", "kind").agg(F.count_distinct("value").alias("n"))
        top = F.max(F.when(F.col("kind").isNotNull(), F.struct("n", F.col("kind").alias("of"))))
        contexts = kinds.groupBy("context").agg(top.alias("top"), F.sum("n").alias("all")).where(F.col("top.n") >= least_values)
        contexts = materialize(contexts.select("context", F.col("top.of").alias("of"), (F.col("top.n") / F.col("all")).alias("trust")), "trusted-contexts")
        alike = known.where("kind IS NULL").join(contexts, "context").where(F.array_contains("looks", F.col("of")))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        best = alike.groupBy("value", "of").agg((1 - doubt).alias("score")).groupBy("value").agg(F.max(F.struct("score", "of")).alias("top"))
        more = best.where(F.col("top.score") >= threshold).select("value", F.col("top.of").alias("as"))
        accepted = materialize(accepted.union(more), "accepted-values")
        before, count = count, accepted.count()
        if count == before:
            return accepted.select("value", F.col("as").alias("kind"))


def find_personal_data(docs: DataFrame, threshold: float = 0.9, least_values: int = 3) -> DataFrame:
    """Personal data in each whole text of ``docs`` (doc_id, text).

    Returns a row for each row: doc_id, ``digest`` (xxhash64 of the text), ``seeds`` (pattern
    matches) and ``spans`` (these and the discovered ones), arrays of kind, start and end in
    code points, end exclusive, by start and then kind. Matches of different kinds may overlap;
    discovered values overlap no seed. A number written in groups is a possible value as a whole
    up to 19 digits; of longer rows of numbers each word is. Null texts count as empty and have none. An empty table
    gives no rows.
    """
    scanned = materialize(scan(docs), "personal-data")
    each = scanned.select("doc_id", "digest", F.explode("mentions").alias("m")).select("doc_id", "digest", "m.*")
    new = bootstrap(each, threshold, least_values).select(F.col("value").alias("hash"), F.col("kind").alias("as"))
    unknown = each.where("kind IS NULL").withColumn("hash", F.xxhash64("value")).join(new, "hash")
    more = unknown.groupBy("doc_id", "digest").agg(F.collect_set(F.struct(F.col("as").alias("kind"), "start", "end")).alias("more"))
    both = scanned.join(more, ["doc_id", "digest"], "left")
    return both.select("doc_id", "digest", "seeds", in_order(F.concat("seeds", F.coalesce("more", F.array()))).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed in ``KINDS``, then end."""
    rank = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind in angle brackets.

    Overlapping spans are cut as one, named after the first. Other columns stay as they are.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("id"), "digest", F.col("spans").alias("cuts"))
    spans = materialize(spans.dropDuplicates(["id", "digest"]), "cuts")
    same = (docs["doc_id"] == spans["id"]) & (F.xxhash64(docs["text"]) == spans["digest"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, kinds: pd.Series) -> pd.Series:
        out = []
        for text, *rows in zip(texts, starts, ends, kinds, strict=True):
            parts, at = [], 0
            for start, end, kind in zip(*rows, strict=True) if text is not None else ():
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    # Only texts with something to cut travel to Python.
    cuts = [F.coalesce(spans["cuts"][part], F.array()) for part in ("start", "end", "kind")]
    text = F.coalesce(cut(F.when(spans["cuts"].isNotNull(), docs["text"]), *cuts), docs["text"])
    return docs.join(spans, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
