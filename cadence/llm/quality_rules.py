"""Rule-based quality filtering as a short-circuit cascade.

Each rule rejects a document by a Spark expression. A small sample shows what each rule costs
and how much it rejects; the rules then run in the order of rejection per cost, and a
document that one rule rejects never reaches the next. The order changes the time taken,
never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.words import SPACES, words
from cadence.sinks.files import materialize

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words inside a five-word window that
    occurs twice or more in the text), all long and over the whole text; 0 for null texts.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay for locating
    it. Columns of ``docs`` named like a statistic are replaced.
    """
    docs = docs.drop(*STATISTICS)
    return _with_repetition(_with_counts(docs)).withColumnsRenamed({name: c for c, name in _aside(docs).items()})


def _aside(docs: DataFrame) -> dict[str, str]:
    """Other names for the columns of ``docs`` that could clash with those made here."""
    return {c: f"{c} of the document" for c in docs.columns if c.startswith("_") or c in STATISTICS}


def _with_counts(docs: DataFrame) -> DataFrame:
    """Add all statistics but n_repeat_words, and ``_one``, the hashes of the words, to ``docs``
    with the names of :func:`_aside`."""
    docs = docs.withColumnsRenamed(_aside(docs))
    text, kept = F.coalesce(F.col("text"), F.lit("")), docs.columns
    step1 = docs.select(*kept, words(F.col("text")).alias("_words"), _lines(text).alias("_lines"))
    hashed = F.transform("_words", lambda w: F.xxhash64(w))
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        hashed.alias("_one"),
    )
    # As rows of an array, the statistics are computed before any filter that reads them.
    return step1.select(*kept, F.inline(F.array(counts)))


def _with_repetition(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words to what :func:`_with_counts` returns, and drop ``_one``."""
    kept = [c for c in counted.columns if c != "_one"]
    # Windows of two, four and five words, each from two shorter ones.
    step3 = counted.withColumn("_two", _joined("_one", "_one", 1))
    step4 = step3.withColumn("_four", _joined("_two", "_two", 2))
    step5 = step4.withColumn("_five", _joined("_four", "_one", 4)).drop("_one", "_two", "_four")
    repeated = F.size("_five") > F.size(F.array_distinct("_five"))
    step6 = step5.withColumn("_at", F.when(repeated, F.sort_array(F.transform("_five", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    n = F.size("_at")
    follows = F.zip_with(F.slice("_at", F.lit(1), n - 1), F.slice("_at", F.lit(2), n - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(follows, lambda x: x.isNotNull()))))
    step7 = step6.withColumn("_starts", starts).drop("_at", "_five")
    m = F.size("_starts")
    gaps = F.zip_with(F.slice("_starts", F.lit(1), m - 1), F.slice("_starts", F.lit(2), m - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(F.aggregate(gaps, F.lit(WINDOW), lambda s, g: s + g))
    return step7.select(*kept, F.inline(F.array(F.struct(covered.cast("long").alias("n_repeat_words")))))


def _lines(text: Column) -> Column:
    """The lines of ``text`` that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _joined(left: str, right: str, shift: int) -> Column:
    """Hashes of longer windows: each of ``left`` with the one of ``right`` ``shift`` further."""
    n = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(shift + 1), n), lambda a, b: F.xxhash64(a, b))


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop. ``base`` rules always come first in a verdict.
    ``repetition`` says that the rule reads n_repeat_words, by far the dearest statistic."""

    name: str
    rejects: Callable[[], Column]
    base: bool = False
    repetition: bool = False


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def repeats_lines() -> Column:
    """Two or more lines equal earlier ones and hold over 30% of the characters of all lines.

    Characters count, not lines: a long text of few lines may well end as it began."""
    every = F.length(F.array_join(_lines(F.col("text")), ""))
    once = F.length(F.array_join(F.array_distinct(_lines(F.col("text"))), ""))
    return (F.col("n_dup_lines") >= 2) & (10 * (every - once).cast("long") > 3 * every.cast("long"))


RULES = (
    Rule("short_or_repetitive", base_failed, base=True, repetition=True),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", repeats_lines),
    Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 14 * F.col("n_words"))),
    Rule("shouting", lambda: 2 * F.regexp_count("text", F.lit(r"\p{Lu}")) > F.col("word_chars")),
    Rule("few_letters", lambda: 2 * F.regexp_count("text", F.lit(r"\p{L}+")) < F.col("n_words")),
)


def order_rules(sample: DataFrame, rules: Sequence[Rule] = RULES, times: int = 5) -> list[Rule]:
    """``rules`` by rejected documents per second on ``sample``, base rules first.

    ``sample`` has the text statistics. Each rule judges it ``times`` times over, and the time
    of a job that judges nothing is taken off. Rules that reject nothing there come last, the
    cheapest first.
    """
    rows = sample.withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(times))))

    def seconds(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = rows.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, rejected

    seconds(F.col("_time") < 0)  # the first job also compiles and reads the files
    idle, measured = seconds(F.col("_time") < 0)[0], []
    for rule in rules:
        if not rule.base:
            took, rejected = seconds(rule.rejects())
            took = max(took - idle, 1e-3)
            measured.append(((-rejected / took, took), rule))
    measured.sort(key=lambda x: x[0])
    return [r for r in rules if r.base] + [r for _, r in measured]


def _verdict(rules: Sequence[Rule]) -> Column:
    """The first of ``rules`` that rejects the document, or null; later ones aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(), F.lit(False)), F.lit(rule.name)).otherwise(verdict)
    return verdict


def _ordered(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> list[Rule]:
    return order_rules(materialize(with_text_statistics(docs.limit(sample_rows)), "rule-sample"), rules)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` (the first rule of the
    cascade that rejects the document, or null) and ``kept``.

    Null, empty and blank texts have no words and fail the base rule. ``sample_rows`` bounds
    the rows used to order the rules; ``kept`` doesn't depend on the order, ``rejected_by`` does
    where several rules reject. Repeated rows are judged alike; an empty table gives no rows.
    """
    verdict = _verdict(_ordered(docs, rules, sample_rows))
    judged = with_text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rejected_by", verdict)
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps, unchanged.

    Rules on plain counts run first; only what passes them has its repeated windows counted."""
    ordered = _ordered(docs, rules, sample_rows)
    plain = _with_counts(docs).where(_verdict([r for r in ordered if not r.repetition]).isNull())
    left = _with_repetition(plain).where(_verdict([r for r in ordered if r.repetition]).isNull())
    return left.select(*[F.col(_aside(docs).get(c, c)).alias(c) for c in docs.columns])
