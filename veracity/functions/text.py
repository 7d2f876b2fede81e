"""Column expressions for cleaning and tokenising article text.

Every function maps a ``Column`` to a ``Column`` and compiles to native
Spark expressions, so cleaning stays inside whole-stage code generation.

The patterns spell out whitespace explicitly: Java's ``\\s`` covers only six
characters, while the cleaning rules treat the Unicode spaces, the separators
U+001C to U+001F and the line and paragraph separators as whitespace too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: tab to carriage return, U+001C to space,
# NEL, no-break space, Ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)

# A web address: http:// or https:// or www. followed by non-whitespace.
URL_PATTERN = f"https?://[^{WHITESPACE_CLASS}]+|www\\.[^{WHITESPACE_CLASS}]+"
# The shortest run from '<' to '>' that holds no line feed.
TAG_PATTERN = "<[^>\\n]*>"
# Anything that is neither a-z nor whitespace.
NON_LETTER_PATTERN = f"[^a-z{WHITESPACE_CLASS}]"
WHITESPACE_RUN_PATTERN = f"[{WHITESPACE_CLASS}]+"
# A TF-IDF token: two or more letters, digits or underscores.
WORD_TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_text(c: Column | str) -> Column:
    """Missing text becomes ``""``; the rest is lower-cased (full Unicode mapping)."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def strip_urls(c: Column | str) -> Column:
    """Replace each web address with one space (apply to lower-cased text)."""
    return F.regexp_replace(_col(c), URL_PATTERN, " ")


def strip_html(c: Column | str) -> Column:
    """Replace each one-line ``<...>`` tag with one space; entities stay."""
    return F.regexp_replace(_col(c), TAG_PATTERN, " ")


def keep_letters(c: Column | str) -> Column:
    """Replace every character other than a-z and whitespace with one space."""
    return F.regexp_replace(_col(c), NON_LETTER_PATTERN, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN_PATTERN, " "))


def clean_text(c: Column | str) -> Column:
    """Bag-of-words cleaning: lower-case, drop URLs, then tags, keep letters, normalise spaces.

    After URLs and tags are gone, keeping letters and collapsing whitespace is
    one substitution: every run of non-letters becomes a single space.
    """
    no_markup = strip_html(strip_urls(lowercase_text(c)))
    return F.trim(F.regexp_replace(no_markup, "[^a-z]+", " "))


def whitespace_tokens(cleaned: Column | str) -> Column:
    """Split cleaned text on single spaces; empty text gives an empty array."""
    cleaned = _col(cleaned)
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of two or more word characters of the lower-cased text."""
    return F.regexp_extract_all(lowercase_text(c), F.lit(WORD_TOKEN_PATTERN), 0)


def tfidf_tokens(cleaned: Column | str) -> Column:
    """Word tokens of already cleaned text: its space-separated words of two or more letters."""
    return F.filter(whitespace_tokens(cleaned), lambda w: F.length(w) >= 2)


def _shifted_ngrams(tokens: Column, n: int) -> Column:
    size = F.size(tokens)
    count = size - n + 1
    grams = F.slice(tokens, 1, count)
    for shift in range(1, n):
        grams = F.zip_with(grams, F.slice(tokens, shift + 1, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngrams(tokens: Column | str, n_min: int = 1, n_max: int = 2) -> Column:
    """All n-grams from ``n_min`` to ``n_max``, shortest first, each in text order.

    Give ``tokens`` its own projection first, so the token expression is not
    re-evaluated inside the array lambdas.
    """
    if n_min < 1 or n_max < n_min:
        raise ValueError(f"bad n-gram range ({n_min}, {n_max})")
    tokens = _col(tokens)
    parts = [tokens if n == 1 else _shifted_ngrams(tokens, n) for n in range(n_min, n_max + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def strip_whitespace(c: Column | str) -> Column:
    """Trim every character of the whitespace class from both ends."""
    return F.regexp_replace(_col(c), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
