"""Find licence notices in texts by ordered signature rules.

A text is reduced to lower-case words. One pass of a keyword automaton over them
tells which rules can match at all; most texts need none. Where the places of
two matches lie within each other, the one of the earlier rule counts (of the
same rule, the longer). Base phrases are reported in any case.

Null and empty texts have no words and no findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from veracity.llm.license_rules import BASE_PHRASES, signature_rules

FOUND_TYPE = "struct<words:long,found:array<struct<label:string,base:boolean,weight:double,first_word:long,last_word:long,start:int,end:int>>>"
# A-Z become a-z; digits, letters and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@cache
def _rules() -> tuple:
    """The signature rules, an automaton of their keywords, and the base phrases with their patterns."""
    from ahocorasick import Automaton

    rules, keywords = signature_rules(), Automaton()
    for rule in rules:
        keywords.add_word(rule.keyword.decode(), rule.keyword)
    keywords.make_automaton()
    phrases = [(label, words.encode(), re.compile(f"(?<= ){words}(?= )".encode())) for words, label in BASE_PHRASES.items()]
    return rules, keywords, phrases


def without_nested(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(rule, start, end)`` without those that lie within, or around, a match of higher priority."""
    # No kept match lies within another, so they are in order of both their starts and their ends.
    kept: list[tuple[int, int, int]] = []
    for rule, start, end in sorted(matches, key=lambda m: (m[0], m[1] - m[2], m[1])):
        at = bisect_left(kept, (start,))
        within = at and end <= kept[at - 1][1] or at < len(kept) and kept[at][0] == start
        around = at < len(kept) and kept[at][1] <= end
        if not within and not around:
            kept.insert(at, (start, end, rule))
    return [(rule, start, end) for start, end, rule in kept]


def license_notices(text: str | None) -> dict:
    """The number of words of ``text`` and its findings in order, as in ``FOUND_TYPE``.

    ``first_word`` and ``last_word`` count words from 0; ``start`` and ``end``
    are the same place in code points, ``end`` exclusive.
    """
    rules, keywords, phrases = _rules()
    words = (text or "").encode().translate(WORD_BYTES).split()
    joined = b" ".join([b"", *words, b""])
    present = {keyword for _, keyword in keywords.iter(joined.decode("latin-1"))}
    found = [(label, True, 1.0, *m.span()) for label, phrase, pattern in phrases if phrase in joined for m in pattern.finditer(joined)]
    if present:
        matches = [(i, *m.span()) for i, rule in enumerate(rules) if rule.keyword in present for m in rule.pattern.finditer(joined)]
        found += [(rules[i].label, False, rules[i].weight, start, end) for i, start, end in without_nested(matches)]
    return {"words": len(words), "found": _placed(text, joined, found) if found else []}


def _placed(text: str, joined: bytes, found: list[tuple]) -> list[dict]:
    """Findings with their places in the words and in the text."""
    places = [word.span() for word in WORD.finditer(text)]
    out, at, number = [], 0, -1
    for label, base, weight, start, end in sorted(found, key=lambda f: (f[3], f[4], f[0], not f[1])):
        number, at = number + joined.count(b" ", at, start), start
        last = number + joined.count(b" ", start, end)
        out.append(dict(label=label, base=base, weight=weight, first_word=number, last_word=last, start=places[number][0], end=places[last][1]))
    return out


def licenses(text: Column) -> Column:
    """``license_notices`` of each text."""

    @F.pandas_udf(FOUND_TYPE)
    def notices(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([license_notices(text) for text in texts], columns=["words", "found"])

    return notices(text)
