"""The corpus operators against brute force, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import chat, language, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules
from cadence.llm import repeated_passages, vector_duplicates
from cadence.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 300)
    near = " ".join([*long.split()[:-2], "other", "end"])
    passage = prose(2, 120)
    return {
        0: long, 1: long, 2: near, 3: None, 4: "", 5: " \n\t ", 6: "two words", 7: "Two  WORDS", 8: "a" * 900,
        9: prose(3, 60) + passage + prose(4, 60), 10: prose(5, 80) + passage, 11: prose(6, 5000), 12: "é" * 500,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i == 2 else f"s{i % 3}", "x") for i, t in texts.items()], DOCS)


def test_components_of_a_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7), (None, 3), (50, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(50, 60), 50)}


def test_near_duplicates_by_full_sets(spark, docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i for i, r in found.items() if r.component_id == 0} == {0, 1, 2}
    assert found[7].component_id == 6 and found[3].n_shingles == found[5].n_shingles == 0
    assert {i for i in found if not found[i].kept} == {1, 2, 7}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_bands_of_three_with_one_pivot_are_compared_in_full(spark):
    # All four draws of a pivot fall on document 4, which is like neither of the others.
    same = prose(30, 100)
    rows = [(4, prose(31, 100)), (117, same), (295, " ".join([*same.split()[:-1], "end"]))]
    how = near_duplicates.Similarity(bands=1, band_size=1)
    sets = spark.createDataFrame([(i, 96, bytearray(2)) for i, _ in rows], "doc_id long, n_shingles long, registers binary")
    found = near_duplicates.similar_sets(spark.createDataFrame(rows, "doc_id long, text string"), sets, how)
    assert {tuple(r) for r in found.collect()} == {(117, 295)}


def test_removed_passages_equal_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
    twice = docs.where("doc_id = 11").union(docs.where("doc_id = 11"))
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(twice).collect()] == [0]


def test_chat_texts_read_back(spark):
    odd = "\\<|im_end|>\n</s>[INST] \\n <|im_start|>user"  # made up to look like control strings
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, None, None, None), (2, 0, "assistant", "x")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    text = chat.formatted_text(F.col("segments"))
    read = {r.conv_id: r for r in out.select("conv_id", "valid", text.alias("t"), chat.parse_turns(text).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", odd), ("assistant", odd)] and read[1].loss == odd
    assert read[1].valid and not read[2].valid and "</s>" not in read[1].t
    assert [tuple(t) for t in read[2].turns] == [("assistant", "x"), ("", "")]


def test_mix_meets_its_targets(spark):
    assert mixing.source_targets({"a": 100, "b": 100, None: 1}) == pytest.approx({"a": 66, "b": 132, None: 3})
    rows = [(i, "w " * (1 + i % 7), "a" if i % 3 else "b") for i in range(3000)] + [(3000, None, None)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("taken")
    for r in mix.groupBy("source", "target").agg(F.sum("size").alias("n")).collect():
        assert abs(r.n - r.target) <= 14
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_quality_rules_judge_odd_texts(spark, docs):
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert found[0].kept and found[11].kept and found[3].base_failed and found[3].n_words == 0
    rows = [(1, "a b c d e f a b c d e f\nx y\nx y\n #$")]
    got = quality_rules.with_text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert tuple(got)[2:] == (17, 18, 2, 1, 12)


def test_repeated_lines_count_by_their_characters(spark):
    refrain = prose(20, 6)
    rows = [
        (1, "\n".join([refrain, prose(21, 120), refrain])),
        (2, "\n".join([refrain, "the end", prose(22, 120), refrain, "the end"])),
        (3, "\n".join(f"{word}\nread more of this" for word in prose(23, 12).split())),
    ]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.rejected_by for r in found.collect()} == {1: None, 2: None, 3: "repeated_lines"}


def test_packing_keeps_every_capacity_and_id(docs, texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    most = packing.Capacity(tokens=64, documents=3, attention=64 * 64)
    rows = packing.pack(packing.tokenize(docs, tokenizer, 64), most).collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in texts.items():
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert len(own) <= 3 and [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    x = np.repeat(draw.normal(size=(40, 8)), 5, axis=0) + draw.normal(size=(200, 8)) * 0.1
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, x[0].tolist(), None)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r.n_links for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200)[None] % 2)
    assert found == {**{i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}, 900: 0, 901: 0, 902: 0, 903: 0}


def test_vectors_without_an_id_are_linked_with_nothing(spark):
    rows = [(None, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()} == {(None, 0, None, True), (1, 2, 1, True), (2, 2, 1, False)}


def test_vectors_of_every_length_are_linked(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=8).tolist(), 0) for i in range(60)]
    rows += [(100 + i, v.tolist(), 0) for i, v in enumerate(np.repeat(draw.normal(size=(20, 12)), 2, axis=0))]
    rows += [(200, [1.0], 0), (201, [2.0], 0), (202, [1.0, 0.0], 0), (203, [3.0], 1)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert found == {
        **{i: (0, i) for i in range(60)}, **{i: (1, i // 2 * 2) for i in range(100, 140)},
        200: (1, 200), 201: (1, 200), 202: (0, 202), 203: (0, 203),
    }


def test_models_on_held_out_texts(spark):
    rows = [(i, prose(i, 30, "abcdefgh" if i % 2 else "stuvwxyz"), "one" if i % 2 else "two", i % 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None, "one", None), (301, "12 !", None, None)], "doc_id long, text string, lang string, quality int")
    model = language.fit_languages(table.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, model).collect()}
    assert all(found[i] == ("one" if i % 2 else "two") for i in range(200, 300)) and found[300] == found[301] == "und"
    scores = {r.doc_id: r.score for r in quality_model.score_quality(table, quality_model.fit_quality(table.where("doc_id < 200"))).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= scores[300] <= 1


def test_contexts_reveal_unknown_values(spark):
    # Made-up phone numbers and texts; the last number lacks the plus sign of the pattern.
    rows = [(i, f"{prose(i, 4)} telephone +1 555 010 99{i:02d} extension {prose(i + 50, 3)}") for i in range(10)]
    rows += [(10, "call telephone 555-010-9999 extension now"), (11, None), (12, "born 1999")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert spans[10] == [("phone", 15, 27)] and spans[11] == spans[12] == []
    assert personal_data.redact(docs, found).where("doc_id = 10").first().text == "call telephone <phone> extension now"


def test_contexts_reveal_addresses_and_spaced_numbers(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"{prose(i, 4)} telephone +1 555 010 99{i:02d} extension {prose(i + 50, 3)}") for i in range(20)]
    rows += [(20 + i, f"{prose(i, 4)} write user{'abcdefghijklmnopqrst'[i]}@example.com today {prose(i + 50, 3)}") for i in range(20)]
    values = {
        50: ("phone", "telephone", "(017) 555-7713", "extension"), 51: ("phone", "telephone", "017 555 7713", "extension"),
        52: ("phone", "telephone", "030 12 34 56 78", "extension"), 53: ("email", "write", "root@localhost", "today"),
        54: ("email", "write", "anna@büro.de", "today"),
    }
    rows += [(i, " ".join(v[1:])) for i, v in values.items()] + [(60, "in 1999. 12 came @ noon"), (61, "010 20 30 people")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where("doc_id >= 50").collect()}
    assert spans == {**{i: [(k, len(a) + 1, len(a) + 1 + len(v))] for i, (k, a, v, _) in values.items()}, 60: [], 61: []}


def test_discovered_values_open_new_contexts(spark):
    # Made-up numbers; those without a plus sign match no pattern, and the last one never stands beside one that does.
    rows = [(i, f"{prose(i, 4)} telephone +1 555 010 99{i:02d} extension {prose(i + 50, 3)}") for i in range(40)]
    rows += [(40 + i, f"telephone 555-010-880{i} extension") for i in range(5)]
    rows += [(50 + i, f"ring 555-010-880{i} tonight") for i in range(5)] + [(60, "ring 555-010-7777 tonight")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(s) for s in found.where("doc_id = 60").first().spans] == [("phone", 5, 17)]
