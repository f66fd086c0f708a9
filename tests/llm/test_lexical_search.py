"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from cadence.llm import lexical_search
from cadence.llm.lexical_search import Search

QUERY = "item_id long, text string, terms string"
DOCUMENT = "doc_id long, text string, score string"


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    """Texts over a few frequent and many rare words, with odd rows among them."""
    draw = random.Random(5)
    words = ["the", "of", "and", "Straße", "x1"] + [f"w{i}" for i in range(300)]
    weights = [200, 150, 100, 50, 50] + [1] * 300
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 60))), "x") for i in range(700)]
    docs += [(700, None, None), (701, "", None), (702, " ,.! ", None), (None, "the of w1 w2", None), (703, "w7 " * 5000 + "end", None)]
    docs += [docs[3], docs[3], (704, "THE STRASSE straße;w9", None), (705, "a" * 70000, None)]
    queries = [(i, " ".join(draw.choices(words, weights, k=12)), "x") for i in range(30)]
    queries += [(30, None, None), (31, "?!", None), (32, "nowhere", None), (None, "w1 W2", None), (33, "w5", None), (33, "w6 w5", None)]
    return docs, queries


def ranked(docs: list[tuple], queries: list[tuple], best: int) -> set[tuple]:
    """The definition of the score, applied to every pair."""

    def found(text: str | None) -> list[str]:
        return re.findall(lexical_search.TERM, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    counts = [(doc_id, collections.Counter(found(text))) for doc_id, text, _ in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    length = sum(n for *_, n in counts)
    holders = collections.Counter(t for _, c, _ in counts for t in c)
    asked = collections.defaultdict(set)
    for item_id, text, _ in queries:
        asked[item_id] |= set(found(text))
    out = set()
    for item_id, terms in asked.items():
        scores = []
        for doc_id, c, n in counts:
            norm = 10 + 90 * n * len(counts) // length
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return out


@pytest.mark.parametrize("how", [Search(), Search(best=3, segment=128, run=16, short=4, block_chars=200)])
def test_ranks_equal_a_plain_scoring(spark, how):
    docs, queries = made_up_rows()
    found = lexical_search.search(spark.createDataFrame(docs, DOCUMENT).repartition(3), spark.createDataFrame(queries, QUERY), how)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == ranked(docs, queries, how.best) and len(rows) == len(set(rows))


def test_empty_tables_rank_nothing(spark):
    docs, queries = (spark.createDataFrame(rows, schema) for rows, schema in zip(made_up_rows(), (DOCUMENT, QUERY), strict=True))
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), queries).count() == 0


def test_long_texts_are_split_between_terms():
    import numpy as np

    data = np.frombuffer(("ab cd " * 50 + "e" * 40).encode(), np.uint8)
    parts = [bytes(data[a:b]) for a, b in lexical_search.pieces(data, 16)]
    assert b"".join(parts) == bytes(data) and len(parts) > 10
    assert sum(len(p.split()) for p in parts) == 101
