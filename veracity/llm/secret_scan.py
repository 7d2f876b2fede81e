"""Find credentials in texts: a keyword automaton, anchored patterns near its hits, checksums.

One Aho-Corasick pass over a text finds every keyword that can open a
credential. A pattern is then tried at the hit and nowhere else, so the cost
of the patterns follows the number of hits, not the length of the text.
Token formats that carry a checksum count only if it holds, which leaves out
made-up examples in documentation.

The scan is a map over rows: no shuffle, and nothing depends on other rows.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from veracity.llm.spans import SPAN_TYPE

# In the order in which spans with equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

SHORTEST_VALUE = 6
SHORTEST_ACCESS = 20
SHORTEST_HEX = 24

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

# Lower-cased keywords and the pattern that each one opens.
OPENS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}

_HEX_MARKS = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
_HEX_RUN = b"x" * SHORTEST_HEX
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def base62_crc32(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits, the last part of a checksummed token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= SHORTEST_VALUE
    if kind == "access":
        return len(match[0]) >= SHORTEST_ACCESS
    return base62_crc32(match[1]) == match[2]


@cache
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for keyword, kind in OPENS.items():
        automaton.add_word(keyword, (len(keyword), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of ``text`` by start, then kind; none for a null text.

    Matches of one kind never overlap. A match that fails its length or
    checksum test still uses up its characters.
    """
    if not text:
        return []
    # One byte per code point keeps the offsets; no character outside ASCII matters here.
    view = text.encode("latin-1", "replace")
    found, free = [], dict.fromkeys(PATTERNS, 0)
    for last, (length, kind) in _automaton().iter(view.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _holds(kind, match):
                found.append((start, KINDS.index(kind), match.end()))
    marks = view.translate(_HEX_MARKS)
    start = marks.find(_HEX_RUN)
    while start >= 0:
        end = HEX.match(text, start).end()
        found.append((start, KINDS.index("hex"), end))
        start = marks.find(_HEX_RUN, end)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """The credentials of ``text`` as an array of spans; empty for null and empty texts."""

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), span)) for span in find_secrets(t)])

    return find(text)
