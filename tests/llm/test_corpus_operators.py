"""Language ID, near-duplicates, fingerprints and line dedup on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from veracity.llm import fingerprints, language_id, line_dedup, ordering, simhash
from veracity.operators.components import connected_components

SYLLABLES = {"aa": "ka lo mi pe tu ra", "bb": "sch ung ein der ich tz", "cc": "eau oux ent ais ré vi"}


def invented(lang: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(words)).capitalize()


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(i, invented(lang, draw, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    odd = [(900, None, "aa"), (901, "", None), (902, "123 !?", "bb"), (903, "жзийклмнопрстуфхцчш " * 20, None), (904, "ka", None)]
    labelled = spark.createDataFrame([*rows, *odd[:3]], "doc_id long, text string, lang string")
    models = language_id.fit_language_models(labelled)
    unseen = spark.createDataFrame([(i, invented(lang, draw, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 20)] + odd, labelled.schema)
    found = {r["doc_id"]: r for r in unseen.withColumn("f", language_id.identified_language(F.col("text"), models)).collect()}
    for number in range(60):
        assert found[number]["f"]["lang_pred"] == found[number]["lang"] and found[number]["f"]["accepted"]
    assert all(found[i]["f"]["lang_pred"] == "und" and not found[i]["f"]["accepted"] for i in (900, 901, 902))
    assert not found[903]["f"]["accepted"] and all(0 <= r["f"]["score"] <= 1 for r in found.values())
    with pytest.raises(ValueError):
        language_id.fit_language_models(labelled.limit(0))


def test_one_wrong_label_does_not_loosen_the_limit():
    draw, limits = np.random.default_rng(1), []
    usual = draw.normal(2, 0.1, (60, 1))
    for odd in (2.0, 14.0):
        models = language_id.LanguageModels(["aa"])
        language_id._calibrate(models, np.vstack([usual, [[odd]]]), np.full(61, 500.0), np.zeros(61, int))
        limits.append(models.limit[0])
    assert limits[1] < 1.5 * limits[0]


def test_probabilities_of_each_context_sum_to_one():
    texts = ["abc abd abc", "bca cab"]
    counts = {lang: np.unique(language_id.letter_runs([t])[0], return_counts=True) for lang, t in zip("xy", texts)}
    models = language_id.kneser_ney(counts)
    after_ab = np.uint64((2 + ord("a") - 1) << 16 | ord("b") + 1) << np.uint64(16)
    total = np.exp2(models.log_probabilities(after_ab | np.arange(1 << 16, dtype=np.uint64)).astype(float)).sum(axis=0)
    assert np.allclose(total, 1, atol=1e-3)


def brute_fingerprint(spark, text: str) -> int:
    words = text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()] if shingles else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_texts(spark):
    for text in ("", "  \n", "One", "One TWO", "É one\ttwo three É one two three", "a b c a b c a b c d"):
        assert simhash.fingerprint_of(text) == brute_fingerprint(spark, text)


def components_of(values: list[int], distance: int) -> list[int]:
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_what_all_pairs_join(spark, distance):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 4))) & (1 << 64) - 1 for c in centres for _ in range(12)} | {0, 1, 3})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    found = dict(tuple(r) for r in connected_components(links).collect())
    groups = {}
    for value, root in zip(signed, components_of(values, distance)):
        groups.setdefault(root, set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values()) and len({*map(min, groups.values())}) == len(groups)


def test_near_duplicate_documents(spark):
    rows = [(5, "same text here now"), (3, "Same TEXT here now"), (9, "other words in this one"), (7, None), (8, " "), (None, "same text here now"), (9, "other words in this one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (3, 3), (9, 9), (9, 9), (7, 7), (8, 7), (None, 3)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(203, 201), (203, 202), (7, 7)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((201, 202, 203), 201)}


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    texts = ["One. Two!\nThree", "Three\nOne. Two!", "One. Two!", "Three", "", None, "😀"]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprints.fingerprint(F.col("text")).alias("f"))
    f = {r["i"]: r["f"] for r in found.collect()}
    assert f[0] == f[1] != f[2] and f[4] == f[5] == [0] * (fingerprints.WORDS + 1) and f[6][0] == 1
    pair = spark.createDataFrame([(f[2], f[3], f[0])], "a array<long>, b array<long>, c array<long>")
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    both, rest, like, unlike = pair.select(
        fingerprints.joined(a, b), fingerprints.taken_out(c, b), fingerprints.likeness(c, c), fingerprints.likeness(a, b)
    ).first()
    assert both == f[0] and rest == f[2] and like == 1.0 and 0 <= unlike < 1


@pytest.mark.parametrize("size", [0, 1, 7, 60])
def test_each_text_stands_beside_the_next(spark, monkeypatch, size):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 20)
    ids = random.Random(size).sample(range(-(2**60), 2**60), size)
    docs = spark.createDataFrame([(i, f"text {i}" if i % 3 else None) for i in ids] + [(None, "x")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["next_text"]) for r in fingerprints.with_next(docs).collect()}
    text = lambda i: f"text {i}" if i % 3 else ""
    ordered = sorted(ids)
    assert found == {i: (text(i), text(ordered[(n + 1) % size])) for n, i in enumerate(ordered)}


def test_range_numbers(spark):
    starts = [-5, 0, 3, 10, 11]
    rows = spark.range(-8, 15).withColumn("n", ordering.range_number(F.col("id"), starts)).collect()
    assert all(r["n"] == max(0, sum(s <= r["id"] for s in starts) - 1) for r in rows)


def test_repeated_lines_leave_their_earliest_place(spark):
    passage, other = " ".join(f"word{i}" for i in range(12)), " ".join(f"other{i}" for i in range(12))
    rows = [(2, f"intro\r\n{passage.upper()}\r\nend"), (1, f"{other}\n{passage}"), (3, f"{passage}\n{other}\n{passage}"), (4, "short line\nshort line"), (5, None), (6, ""), (None, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string")
    found = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert set(found) == {2, 3} and found[2]["text"] == "intro\r\nend" and found[3]["text"] == ""
    assert [tuple(r) for r in found[2]["removed"]] == [(7, 7 + len(passage), 1, len(other) + 1)]
    assert len(found[3]["removed"]) == 3 and line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_unless_they_shape_their_own_text(spark):
    rows = [(1, "All rights reserved.\nfirst text"), (2, "second text\nall rights  reserved.\nmore"), (3, "la\none\nla\ntwo\nla"), (4, "x\nx\nx\nx\nx"), (5, "la\nfive\nla")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {2: "second text\nmore", 4: "x\nx\nx", 5: "five"}


def test_a_passage_inside_other_lines_goes(spark):
    words = lambda name, count: [f"{name}{i}" for i in range(count)]
    shared, junk = words("shared", 80), "la " * 200
    texts = {1: words("a", 30) + shared + words("b", 30), 2: words("c", 7) + shared + words("d", 40), 3: words("e", 40) + shared}
    rows = [(i, f"top{i}\n" + " ".join(text) + f"\nend{i}") for i, text in texts.items()] + [(4, junk)]
    found = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {2, 3, 4} and 20 <= len(found[4]["text"].split()) < 40
    for i, own in ((2, words("c", 7) + words("d", 40)), (3, words("e", 40))):
        left = found[i]["text"].split()
        assert [w for w in left if not w.startswith("shared")] == [f"top{i}", *own, f"end{i}"]
        assert len(left) < len(own) + 20 and found[i]["removed"][0]["first_doc_id"] == 1
        assert "  " not in found[i]["text"] and " \n" not in found[i]["text"]
