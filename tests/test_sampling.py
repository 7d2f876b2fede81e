"""Exact sizes, stratification and reproducibility of samples and splits."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veracity.operators import sampling
from veracity.operators.ranking import with_global_offsets


@given(st.dictionaries(st.integers(0, 3), st.integers(0, 500), min_size=1), st.integers(0, 2000))
@settings(max_examples=200, deadline=None)
def test_largest_remainder_shares_exactly(counts, total):
    n = sum(counts.values())
    total = min(total, n)
    shares = sampling.largest_remainder(counts, total)
    assert sum(shares.values()) == (total if n else 0)
    for c, k in counts.items():
        if n:
            assert abs(shares[c] - k * total / n) < 1.0
            assert 0 <= shares[c] <= k


@given(st.dictionaries(st.integers(0, 1), st.integers(0, 5000), min_size=2))
@settings(max_examples=200, deadline=None)
def test_class_quotas_add_up(counts):
    n = sum(counts.values())
    if n < 4:
        return
    train, val, test = sampling.split_sizes(n)
    quotas = sampling.class_quotas(counts)
    assert sum(q[0] for q in quotas.values()) == train
    assert sum(q[1] for q in quotas.values()) == val
    assert sum(q[2] for q in quotas.values()) == test
    for c, (a, b, d) in quotas.items():
        assert a + b + d == counts[c] and min(a, b, d) >= 0


def test_split_sizes_rounding():
    assert sampling.split_sizes(660) == (462, 99, 99)
    assert sampling.split_sizes(7) == (4, 1, 2)
    with pytest.raises(ValueError):
        sampling.split_sizes(10, 0.6, 0.5)


@pytest.fixture(scope="module")
def skewed(spark):
    # 997 rows: one class holds nine tenths of them.
    rows = [(i * 7919 + 13, 0 if i % 10 else 1) for i in range(997)]
    return spark.createDataFrame(rows, "doc_id long, label int")


def _assignment(df):
    return {r["doc_id"]: r["split"] for r in df.select("doc_id", "split").collect()}


def test_stratified_split_exact_and_reproducible(skewed):
    split = sampling.stratified_split(skewed, "label", "doc_id", seed=3)
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("label", "split").count().collect()}
    quotas = sampling.class_quotas({0: 897, 1: 100})
    for c, q in quotas.items():
        assert (counts.get((c, "train"), 0), counts.get((c, "val"), 0), counts.get((c, "test"), 0)) == q
    again = sampling.stratified_split(skewed.repartition(7), "label", "doc_id", seed=3)
    assert _assignment(split) == _assignment(again)
    other = sampling.stratified_split(skewed, "label", "doc_id", seed=4)
    assert _assignment(split) != _assignment(other)


def test_random_split_exact(skewed):
    split = sampling.random_split(skewed, "doc_id", seed=9)
    counts = {r[0]: r[1] for r in split.groupBy("split").count().collect()}
    assert (counts["train"], counts["val"], counts["test"]) == sampling.split_sizes(997)
    assert _assignment(split) == _assignment(sampling.random_split(skewed.coalesce(1), "doc_id", seed=9))


@pytest.mark.parametrize("n", [1, 10, 500, 996, 997, 5000])
def test_sample_n_exact_and_stable(skewed, n):
    sample = sampling.sample_n(skewed, n, "doc_id", seed=5)
    ids = [r[0] for r in sample.select("doc_id").collect()]
    assert len(ids) == min(n, 997) and len(set(ids)) == len(ids)
    again = {r[0] for r in sampling.sample_n(skewed.repartition(5), n, "doc_id", seed=5).select("doc_id").collect()}
    assert set(ids) == again


def test_sample_is_prefix_of_larger_sample(skewed):
    small = {r[0] for r in sampling.sample_n(skewed, 50, "doc_id", seed=5).collect()}
    large = {r[0] for r in sampling.sample_n(skewed, 400, "doc_id", seed=5).collect()}
    assert small <= large


def test_global_offsets_number_every_row(spark):
    # Many rows share one key value, as a hot key would.
    rows = [(i % 3 if i % 4 else 1, f"t{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, term string")
    numbered = with_global_offsets(df, ["k", "term"], offset_col="pos")
    got = [(r["k"], r["term"], r["pos"]) for r in numbered.orderBy("pos").collect()]
    want = sorted(rows)
    assert [(k, t) for k, t, _ in got] == want
    assert [p for *_, p in got] == list(range(len(rows)))


def test_sample_none_keeps_all(skewed):
    assert sampling.sample_n(skewed, None).count() == 997
    assert sampling.sample_n(skewed.where(F.lit(False)), 10).count() == 0


def test_cuts_between_copies_keep_exact_sizes(spark):
    # One article holds four tenths of a class, so a split may end between its copies; one id has two texts.
    rows = [(i, f"text {i}", i % 2) for i in range(300)] + [(1000, "hot", 1)] * 100 + [(1000, "hot, edited", 1)] * 7 + [(None, "no id", 0)] * 5
    df = spark.createDataFrame(rows, "article_id long, text string, label int")
    for seed in (1, 2):
        split = sampling.stratified_split(df, "label", "article_id", seed=seed)
        got = sorted(map(str, split.collect()))
        counts = {(r[0], r[1]): r[2] for r in split.groupBy("label", "split").count().collect()}
        for c, sizes in sampling.class_quotas({0: 155, 1: 257}).items():
            assert tuple(counts.get((c, s), 0) for s in sampling.SPLITS) == sizes
        assert sorted(map(str, df.collect())) == sorted(map(str, split.drop("split").collect()))
        again = sampling.stratified_split(df.repartition(5), "label", "article_id", seed=seed)
        assert sorted(map(str, again.collect())) == got
    assert sampling.sample_n(df, 250, "article_id").count() == 250
