"""Adding a crawl to a written corpus. All texts are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from veracity.functions.text import clean_text
from veracity.operators import sampling
from veracity.plans import corpus_jobs


def rows_of(spark, *rows):
    return spark.createDataFrame(list(rows), "article_id long, text string, label int")


def test_texts_stay_grow_leave_and_join(spark, tmp_path):
    first = rows_of(spark, (1, "Rain today", 1), (2, "rain TODAY!", 1), (3, "Old plot", 0), (4, "both ways", 0), (5, "both ways", 1), (6, "", 0))
    corpus_jobs.deduplicate(spark, first, f"{tmp_path}/a")
    before = {r["article_id"]: r["split"] for r in spark.read.parquet(f"{tmp_path}/a/corpus").collect()}
    second = rows_of(
        spark, (0, "rain today", 1), (7, "old plot", 1), (8, "both ways", 0), (9, "new cure", 0), (10, "New cure.", 0), (11, "new row", 0), (12, "new row", 1)
    )
    got = {r["article_id"]: r for r in corpus_jobs.extend_deduplicated(spark, f"{tmp_path}/a", second, f"{tmp_path}/b").collect()}
    assert {i: (r["text"], r["label"], r["rows"], r["is_new"]) for i, r in got.items()} == {
        1: ("Rain today", 1, 3, False), 6: ("", 0, 1, False), 9: ("new cure", 0, 2, True),
    }
    assert all(got[i]["split"] == before[i] for i in (1, 6))
    doubtful = {r["article_id"]: r["rows"] for r in spark.read.parquet(f"{tmp_path}/b/contradictory").collect()}
    assert doubtful == {3: 2, 4: 3, 11: 2}
    # The result can be extended again; an empty crawl changes nothing but the mark.
    again = corpus_jobs.extend_deduplicated(spark, f"{tmp_path}/b", second.limit(0), f"{tmp_path}/c").collect()
    assert {(r["article_id"], r["rows"], r["split"], r["is_new"]) for r in again} == {(i, r["rows"], r["split"], False) for i, r in got.items()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_two_crawls_hold_what_one_corpus_holds(spark, request, which):
    folder = request.getfixturevalue(which)
    content = lambda df: Counter((r["clean"], r["label"], r["rows"]) for r in df.withColumn("clean", clean_text("text")).collect())
    extended = corpus_jobs.extend_corpus(spark, folder)
    assert content(extended) == content(corpus_jobs.deduplicated_corpus(spark, folder))
    rows = extended.collect()
    fresh = [r for r in rows if r["is_new"]]
    assert 0 < len(fresh) < len(rows)
    quotas = sampling.class_quotas(Counter(r["label"] for r in fresh))
    sizes = Counter((r["label"], r["split"]) for r in fresh)
    assert all(sizes[c, s] == n for c, q in quotas.items() for s, n in zip(sampling.SPLITS, q))
