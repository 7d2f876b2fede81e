"""Text cleaning and tokenising expressions against plain-Python versions of the same rules."""

from __future__ import annotations

import re

import pytest
import regex

from veracity.functions import text as tx

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
WS_CLASS = re.escape(WS)

# Made-up snippets for the test, chosen to hit the edge cases of each rule.
TEXTS = [
    None,
    "",
    "   ",
    "Hello, World!",
    "Visit https://example.com/a?b=1 now or www.test.org.",
    "http://x.y tail and WWW.UPPER.COM",
    "<b>bold</b> &amp; <a href='x'>link</a>",
    "<p\nclass='multi'>not a one-line tag</p>",
    "tabs\tand em　spaces line\x1cfs",
    "İstanbul DÉJÀ vu ß STRASSE",
    "numbers 123 and under_score a b cd",
    "café naïve résumé αβ да",
    "<<nested>> >stray< <>",
    "a" * 5000 + " end",
]


def py_lower(t):
    return (t or "").lower()


def py_strip_urls(s):
    return re.sub(f"https?://[^{WS_CLASS}]+|www\\.[^{WS_CLASS}]+", " ", s)


def py_strip_html(s):
    return re.sub("<[^>\n]*>", " ", s)


def py_keep_letters(s):
    return re.sub(f"[^a-z{WS_CLASS}]", " ", s)


def py_collapse(s):
    return re.sub(f"[{WS_CLASS}]+", " ", s).strip(" ")


def py_clean(t):
    return py_collapse(py_keep_letters(py_strip_html(py_strip_urls(py_lower(t)))))


def py_ngrams(tokens):
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")


def _by_id(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize(
    "expr, expected",
    [
        (lambda: tx.lowercase_text("text"), py_lower),
        (lambda: tx.strip_urls(tx.lowercase_text("text")), lambda t: py_strip_urls(py_lower(t))),
        (lambda: tx.strip_html(tx.strip_urls(tx.lowercase_text("text"))), lambda t: py_strip_html(py_strip_urls(py_lower(t)))),
        (
            lambda: tx.keep_letters(tx.strip_html(tx.strip_urls(tx.lowercase_text("text")))),
            lambda t: py_keep_letters(py_strip_html(py_strip_urls(py_lower(t)))),
        ),
        (lambda: tx.clean_text("text"), py_clean),
        (lambda: tx.collapse_whitespace(tx.keep_letters(tx.strip_html(tx.strip_urls(tx.lowercase_text("text"))))), py_clean),
    ],
    ids=["lowercase", "urls", "html", "letters", "clean", "collapse"],
)
def test_cleaning_step(texts, expr, expected):
    got = _by_id(texts.select("id", expr().alias("out")))
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_clean_text_never_null_and_only_letters(texts):
    for value in _by_id(texts.select("id", tx.clean_text("text"))).values():
        assert value is not None
        assert re.fullmatch("([a-z]+( [a-z]+)*)?", value)


def test_whitespace_and_tfidf_tokens(texts):
    df = texts.select("id", tx.clean_text("text").alias("c")).select(
        "id", tx.whitespace_tokens("c").alias("w"), tx.tfidf_tokens("c").alias("t")
    )
    for r in df.collect():
        cleaned = py_clean(TEXTS[r["id"]])
        words = cleaned.split(" ") if cleaned else []
        assert r["w"] == words
        assert r["t"] == [w for w in words if len(w) >= 2]


def test_word_tokens(texts):
    got = _by_id(texts.select("id", tx.word_tokens("text")))
    assert got == {i: regex.findall(r"[\p{L}\p{N}_]{2,}", py_lower(t)) for i, t in enumerate(TEXTS)}


def test_ngrams_one_and_two(texts):
    df = texts.select("id", tx.tfidf_tokens(tx.clean_text("text")).alias("tok")).select(
        "id", "tok", tx.ngrams("tok", 1, 2).alias("g"), tx.ngrams("tok", 2, 2).alias("bi")
    )
    for r in df.collect():
        assert r["g"] == py_ngrams(r["tok"])
        assert r["bi"] == py_ngrams(r["tok"])[len(r["tok"]):]


def test_ngrams_rejects_bad_range():
    with pytest.raises(ValueError):
        tx.ngrams("tok", 2, 1)
