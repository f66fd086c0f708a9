"""The secret scan on made-up credentials; none of them is real."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from cadence.llm import credentials

DOCUMENT = "doc_id long, text string, site string, spans string, row string"
LIVE, EXAMPLE = "q7Zt2Lk9Vx4Bn8Rw3Yc6", "k3Jd8Hs5Qp1Mz7Xa2Gf4"


def find(spark, rows):
    docs = spark.createDataFrame([(i, t, s, "x", "x") for i, t, s in rows], DOCUMENT)
    found = credentials.find_secrets(docs, F.col("site"), F.col("text"))
    return {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}


def test_ownership_separates_live_keys_from_copied_examples(spark):
    rows = [(i, f"page {i} shows {EXAMPLE} as a key", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"note {i}: {LIVE} works", "mine") for i in range(3)]
    rows += [(30, "password=plainword7word", "mine"), (31, "he typed plainword7word again", "yours")]
    rows += [(40 + i, f"step {i} api_key: {EXAMPLE}", f"s{i}") for i in range(2)]
    found = find(spark, rows)
    assert all(not found[i] for i in range(12))
    assert found[20] == [("assign", 8, 28, False, 1, 3, True)]
    assert found[30] == [("assign", 0, 23, True, 2, 2, True)] and found[31] == [("assign", 9, 23, False, 2, 2, True)]
    assert [(s[0], s[3], s[4], s[6]) for s in found[40]] == [("assign", True, 12, False)]


def test_pattern_matches_equal_a_plain_search(spark):
    draw = random.Random(8)
    parts = ["token", "SECRET", "apikey", "api_key", "paſſwd", "passwd", "=", ":", " ", '"', "'", "AKIA", "ab12", "0f", "XY9", "-", "é", "\n", "Z", "abcdef0123456789abcdef01"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    assign = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for text in texts:
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [m[:3] for m in credentials.matches(text)] == sorted(plain, key=lambda m: (m[1], credentials.KINDS.index(m[0])))


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None, None), (2, "", "a"), (None, f"token={LIVE}", None), (3, f"token={LIVE}", None), (3, f"token={LIVE}", None), (4, f"me{LIVE}@example.com", "a")]
    found = find(spark, rows)
    assert found[1] == found[2] == found[4] == []
    assert found[None] == found[3] == [("assign", 0, 26, True, 1, 1, True)]
    assert find(spark, []) == {}


def test_very_long_texts_take_linear_time():
    begin = time.monotonic()
    for text in ("0a" * 500_000, "AKIA" * 250_000, "token " * 150_000, "token" + " " * 900_000, f"token={LIVE} " * 40_000, f"{LIVE} " * 40_000, "a" * 1_000_000 + "@"):
        list(credentials.candidates(text, credentials.matches(text)))
    assert time.monotonic() - begin < 60
