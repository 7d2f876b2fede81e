"""Licence notices, conversation repair and whitening against plain versions.

All conversations and notices here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from veracity.llm import conversation_repair as repair
from veracity.llm import license_rules, license_scan, queries, whitening

NOTICES = [
    None, "", "...", "no licence here", "Under the MIT license, under the mit LICENSE", "cc by nc cc by nc CC-BY-NC-SA 4.0",
    "Licensed under the Apache License,\nVersion 2.0; é under the MIT License", "licensed under the Foo Bar License",
    "SPDX-License-Identifier: GPL-3.0-or-later", "GNU Lesser General Public License v2.1 or later", "Summit license", "word " * 50_000 + "AGPLv3",
]


def plain_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {tuple(phrase.split()): label for phrase, label in license_rules.BASE_PHRASES.items()}
    return len(words), sorted((i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase)


@pytest.mark.parametrize("text", NOTICES)
def test_base_phrases_equal_a_plain_search(text):
    scan = license_scan.license_notices(text)
    assert (scan["words"], sorted((f["first_word"], f["label"]) for f in scan["found"] if f["base"])) == plain_places(text)


def test_earlier_rules_suppress_nested_matches():
    labels = {t: [f["label"] for f in license_scan.license_notices(t)["found"] if not f["base"]] for t in NOTICES[6:]}
    assert labels[NOTICES[6]] == ["apache-2", "mit"]
    assert [labels[t] for t in NOTICES[7:]] == [["unknown"], ["gpl-3-or-later"], ["lgpl-2-1-or-later"], [], ["agpl-3"]]
    found = license_scan.license_notices(NOTICES[6])["found"]
    assert [NOTICES[6][f["start"] : f["end"]] for f in found if f["base"]] == ["Apache License,\nVersion 2", "under the MIT License"]


def test_nested_matches_equal_a_check_of_all_pairs():
    rng = random.Random(3)
    for _ in range(300):
        matches = [(rng.randrange(4), a := rng.randrange(20), a + rng.randrange(1, 8)) for _ in range(12)]
        kept = []
        for rule, start, end in sorted(matches, key=lambda m: (m[0], m[1] - m[2], m[1])):
            if not any(a <= start and end <= b or start <= a and b <= end for _, a, b in kept):
                kept.append((rule, start, end))
        assert sorted(license_scan.without_nested(matches)) == sorted(kept)


def test_license_query(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(NOTICES)]
    spark.createDataFrame(rows, "doc_id long, text string, scan string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.scan_licenses(spark, str(tmp_path)).collect():
        count, places = plain_places(NOTICES[row.doc_id])
        starts = [start for start, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (count, len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.scan_licenses(spark, f"{tmp_path}/empty").count() == 0


def cheapest(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Cost, letters and repaired turns, by trying every edit and keeping whole sequences."""
    best = {"": (0, "", ())}

    def tell(found, letters, cost, audit, turns):
        shape = letters if len(letters) < 2 else letters[-1] if letters[-1] == "u" else "ua"
        if re.fullmatch("s?(ua)*u?", letters) and (shape not in found or (cost, audit) < found[shape][:2]):
            found[shape] = (cost, audit, turns)

    initials = lambda turns: "".join(role[:1] or "?" for role, _ in turns)

    def inserted(found):
        for _ in range(3):
            for cost, audit, turns in list(found.values()):
                for role in ("user", "assistant"):
                    new = (*turns, (role, ""))
                    tell(found, initials(new), cost + 3, audit + "I", new)
        return found

    best = inserted(best)
    for role, text, fault in rows:
        found = {}
        for cost, audit, turns in best.values():
            tell(found, initials(turns), cost + 4, audit + "D", turns)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                for letter, new_role, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    new = (*turns, (new_role, text))
                    tell(found, initials(new), cost + price + extra, audit + letter, new)
        best = inserted(found)
    return min(entry for entry in best.values() if re.fullmatch("(s?(ua)+)?", initials(entry[2])))


def test_repairs_equal_whole_sequence_search():
    rng = random.Random(1)
    for _ in range(1500):
        roles, faults = ["user", "assistant", "system", " ", "tool"], [None, None, "blank", "truncated", "duplicate"]
        rows = [(rng.choice(roles), rng.choice("ab"), rng.choice(faults)) for _ in range(rng.randrange(9))]
        edits = []
        found = repair.Repair(lambda letter, row: edits.append((letter, row)))
        for turn, row in enumerate(rows):
            found.add(turn, *row)
        cost = found.close()
        assert (cost, "".join(e for e, _ in edits), tuple(row[1:] for _, row in edits if row)) == cheapest(rows)


def test_settled_edits_are_handed_on_early():
    edits = []
    found = repair.Repair(lambda letter, row: edits.append(letter))
    for turn in range(1000):
        found.add(turn, ("user", "assistant")[turn % 2], "Fine.", None)
        assert len(edits) >= turn - 3


def test_conversation_summaries_and_edits(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", " ", "", None, "So?\n"]
    rows = [(rng.randrange(12), rng.choice([None, *range(7)]), rng.choice(["user", "assistant", "system", None]), rng.choice(texts), 1) for _ in range(200)]
    rows += rows[:20] + [(99, 5, "user", "Hot.", 1)] * 500 + [(None, 1, "user", "Lost.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a int").repartition(7)
    ids = spark.createDataFrame([(i,) for i in [*range(13), 99, 99]], "conv_id long")
    got = {row.conv_id: row for row in repair.repair_summaries(turns, ids).collect()}
    edits = repair.repaired_turns(turns).orderBy("conv_id", "place").collect()
    assert sorted(got) == [*range(13), 99]
    for conv_id, row in got.items():
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        seen, judged, counts = set(), [], dict(blank=0, duplicate=0, truncated=0)
        for _, role, text in own:
            visible = text.strip(" \t\n\v\f\r")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
            if fault:
                counts[fault] += 1
        cost, audit, repaired = cheapest(judged)
        numbers = {t for t, _, _ in own if t is not None}
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(row) == (conv_id, gaps, *counts.values(), illegal, cost, audit, digest)
        mine = [e for e in edits if e.conv_id == conv_id]
        assert "".join(e.edit for e in mine) == audit and tuple((e.role, e.text) for e in mine if e.edit != "D") == repaired
    assert repair.repair_summaries(turns.limit(0)).count() == repair.repaired_turns(turns.limit(0)).count() == 0


@pytest.mark.parametrize("values", [np.linspace(1, 5, 40), np.r_[2 + np.arange(4) * 1e-9, np.linspace(3, 9, 20)], np.r_[1.0, 1.0, 7.0, 7.0, 9.0], [3.0]])
def test_eigenvectors_are_exact_and_orthogonal(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0] + 100
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v) for i, v in enumerate([*data.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").repartition(5)
    fitted = whitening.fit_whitening(vectors, "v", 4)
    white = vectors.withColumn("w", fitted.whitened(F.col("v")))
    got = {row.id: row.w for row in white.collect()}
    values, basis = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i] for i in range(400)]), np.abs(expected), atol=1e-9)
    assert all(got[i] is None for i in range(400, 406))
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum()) and whitening.identity_error(white, "w") < 1e-9
    assert len(whitening.fit_whitening(vectors, "v").variances) == 5
    assert whitening.fit_whitening(vectors.limit(0), "v") is None
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, v array<double>")
    assert [row.w for row in same.select(whitening.fit_whitening(same, "v").whitened(F.col("v")).alias("w")).collect()] == [[]] * 3
