"""The named corpus queries on made-up tables, against plain Python versions of their results."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cadence.llm import queries, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(draw: random.Random, n: int, letters: str = "abcdefghijk") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeated lines, made-up personal data and odd texts."""
    draw = random.Random(42)
    out: dict[int, str | None] = {i: prose(draw, draw.randint(1, 150)) for i in range(60)}
    for i in range(60, 90):
        words = out[i - 60].split()
        words[draw.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    out |= {90 + i: out[i] for i in range(5)}
    out |= {100: None, 101: "", 102: " \n\t", 103: "one", 104: "One", 105: "a b", 106: "é" * 700, 107: "long " * 3000}
    under, over = "".join(draw.choices("lmnop ", k=399)), "".join(draw.choices("lmnop ", k=401))
    out |= {110: "A" + under + "B", 111: "C" + under + "D", 112: "A" + over + "B", 113: "C" + over + "D"}
    out |= {120 + i: "\n".join([prose(draw, 8), "read more", prose(draw, 4), "read more", "## $ |", "read more"] * 2) for i in range(4)}
    out |= {130 + i: f"{prose(draw, 9)} telephone +1 (555) 010-99{i:02d} extension {prose(draw, 9)} me{i}@example.com" for i in range(10)}
    out |= {140: "10.0.0.1 300.1.1.1 1.2.3.4.5 4111 1111 1111 1111 4111-1111-1111-1112 a@b a@b.c.", 141: "call telephone 555-010-9999 extension"}
    return out


@pytest.fixture(scope="module")
def tables(spark, texts) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en" if i % 2 else "de", None if i % 7 == 0 else f"s{i % 5}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_removed_passages(spark, tables, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    expected = set()
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 399):
            if seen[d[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        expected.add((i, len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha(kept)))
    found = {tuple(r) for r in queries.passage_removal(spark, tables).collect()}
    assert found == expected
    removed = {r[0]: r[2] for r in found}
    assert [removed[i] for i in (110, 111, 112, 113)] == [0, 0, 401, 401]  # a passage must have 400 bytes


def test_near_duplicate_groups(spark, tables, texts):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    expected = {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in queries.near_duplicate_documents(spark, tables).collect()} == expected


def test_mixing_takes_its_targets(spark, tables, texts):
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    rows = queries.source_mixing(spark, tables).collect()
    assert {r.doc_id: r.size for r in rows} == sizes
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[None if r.doc_id % 7 == 0 else f"s{r.doc_id % 5}"].append(r)
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    held = {s: sum(r.size for r in own) for s, own in by_source.items()}
    left, targets = dict(zip(sorted(held, key=lambda s: (s is None, s or "")), (1, 2, 3, 1, 2, 3))), {}
    while True:
        rest = sum(held.values()) - sum(targets.values())
        full = [s for s in left if rest * left[s] / sum(left.values()) > 3 * held[s]]
        if not full:
            break
        targets |= {s: 3 * held[s] for s in full}
        left = {s: w for s, w in left.items() if s not in full}
    targets |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    for source, own in by_source.items():
        assert own[0].source_size == held[source] and own[0].target == pytest.approx(targets[source])
        # The cut falls before or after the longest document, whose words the sources then share.
        shared = max(sizes.values()) / 2 * targets[source] / sum(targets.values())
        assert abs(sum(r.taken for r in own) - targets[source]) <= max(r.size for r in own) + shared


def statistics(text: str | None) -> tuple:
    words, lines, text = WORD.findall(text or ""), [], text or ""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    twice = {w for w, n in collections.Counter(windows).items() if n > 1}
    inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_quality_statistics_and_verdicts(spark, tables, texts):
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, tables).collect()}
    assert {i: tuple(r)[1:7] for i, r in rows.items()} == {i: statistics(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows.values())
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "1 AS _words", "2 AS n_words", "3 AS `_one`")
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns and kept.where("_words = 1 AND n_words = 2 AND _one = 3").count() == kept.count()
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_patterns(spark, tables, texts):
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, tables).collect()}
    for i, text in texts.items():
        spans = [(m.start(), rank, f"{k}:{m.start()}:{m.end()}") for rank, (k, (p, ok)) in enumerate(tests.items()) for m in re.finditer(p, text or "") if ok(m[0])]
        listed = [s for _, _, s in sorted(spans)]
        assert tuple(rows[i])[1:5] == tuple(sum(s.startswith(k) for s in listed) for k in tests)
        assert rows[i].base_sha256 == sha(",".join(listed)) and set(listed) <= set(rows[i].spans.split(",")) | {""}
    assert rows[141].spans == "phone:15:27" and not rows[141].n_phone  # found by its context alone


def test_languages_are_held_out(spark, tables, texts):
    rows = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(rows[i].lang_pred == "und" for i in (100, 101, 102)) and {r.lang_pred for r in rows.values()} <= {"en", "de", "und"}


def test_pipeline_keeps_clean_text_and_packs_it(spark, tables, texts):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.run(spark, tables).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in pieces}
    good = {i for i, t in texts.items() if not statistics(t)[-1]}
    assert set(ids) <= good and not {i for i in ids if 90 <= i < 95}  # copies of earlier documents
    changed = texts[130].replace("+1 (555) 010-9900", "<phone>").replace("me0@example.com", "<email>")
    if 130 in ids:
        assert ids[130] == [*tokenizer.encode(changed, add_special_tokens=False).ids, 0]
    assert not any("010-99" in tokenizer.decode(x) for x in ids.values())
    used = collections.Counter()
    for r in pieces:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048
