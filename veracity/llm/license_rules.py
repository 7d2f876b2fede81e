"""Signature rules for licence notices.

Rules match a text's lower-case words joined by single blanks, so case,
punctuation and line breaks don't matter: ``Apache License, Version 2.0`` reads
``apache license version 2 0``. Earlier rules have priority over later ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Phrases that are reported wherever they stand, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

V = r"(?:v |v|version |ver )?"
L = "licen[sc]e"
GPL = "(?:gnu )?(?:general public " + L + "|gpl)"
LGPL = "(?:gnu )?(?:lesser general public " + L + "|library general public " + L + "|lgpl)"
AGPL = "(?:gnu )?(?:affero general public " + L + "|agpl)"
LATER = r"(?: 0)?(?: only)? ?(?:or(?: at your option)?(?: any)? (?:later|newer)(?: version)?|plus)"

# ``label | keyword | name``: the keyword is a word or words that every match of the name contains.
NAMES = rf"""
agpl-3-or-later | agpl | agpl ?{V}3{LATER}
agpl-3-or-later | affero | {AGPL} {V}3{LATER}
agpl-3 | agpl | agpl ?{V}3(?: 0)?(?: only)?
agpl-3 | affero | {AGPL} {V}3(?: 0)?(?: only)?
agpl | agpl | (?:gnu )?agpl
agpl | affero | {AGPL}
lgpl-3-or-later | lgpl | lgpl ?{V}3{LATER}
lgpl-2-1-or-later | lgpl | lgpl ?{V}2 1{LATER}
lgpl-3 | lgpl | lgpl ?{V}3(?: 0)?(?: only)?
lgpl-2-1 | lgpl | lgpl ?{V}2 1(?: only)?
lgpl-3-or-later | lesser | {LGPL} {V}3{LATER}
lgpl-2-1-or-later | lesser | {LGPL} {V}2 1{LATER}
lgpl-3 | lesser | {LGPL} {V}3(?: 0)?(?: only)?
lgpl-2-1 | lesser | {LGPL} {V}2 1(?: only)?
lgpl-2 | library | {LGPL} {V}2(?: 0)?(?: only)?
lgpl | lgpl | (?:gnu )?lgpl
lgpl | lesser | {LGPL}
gfdl | documentation | (?:gnu )?free documentation {L}(?: {V}1 [123])?
gfdl | gfdl | (?:gnu )?gfdl(?: {V}1 [123])?
gpl-3-or-later | gpl | gpl ?{V}3{LATER}
gpl-2-or-later | gpl | gpl ?{V}2{LATER}
gpl-3-or-later | public | {GPL} {V}3{LATER}
gpl-2-or-later | public | {GPL} {V}2{LATER}
gpl-3 | gpl | gpl ?{V}3(?: 0)?(?: only)?
gpl-2 | gpl | gpl ?{V}2(?: 0)?(?: only)?
gpl-3 | gplv3 | gplv3
gpl-2 | gplv2 | gplv2
gpl-3 | public | {GPL} {V}3(?: 0)?(?: only)?
gpl-2 | public | {GPL} {V}2(?: 0)?(?: only)?
gpl-1 | public | {GPL} {V}1(?: 0)?(?: only)?
gpl | gpl | gnu gpl
gpl | public | gnu general public {L}
apache-2 | apache | apache (?:software )?{L} {V}2(?: 0)?
apache-2 | apache | apache ?{V}2(?: 0)?(?: {L})?
apache-1-1 | apache | apache (?:software )?{L} {V}1 1
apache-1 | apache | apache (?:software )?{L} {V}1(?: 0)?
apache | apache | apache (?:software )?{L}
mit-0 | mit | mit 0|mit no attribution(?: {L})?
mit | mit | mit (?:x11 |expat )?{L}
mit | expat | expat {L}
x11 | x11 | x11 {L}
bsd-0 | bsd | 0bsd|(?:zero|0) clause bsd(?: {L})?
bsd-2 | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: {L})?
bsd-3 | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: {L})?
bsd-4 | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd|old bsd)(?: {L})?
bsd | bsd | bsd(?: style)? {L}
isc | isc | isc {L}
mpl-2 | mozilla | mozilla public {L} {V}2(?: 0)?
mpl-1-1 | mozilla | mozilla public {L} {V}1 1
mpl-2 | mpl | mpl ?{V}2(?: 0)?
mpl-1-1 | mpl | mpl ?{V}1 1
mpl | mozilla | mozilla public {L}
epl-2 | eclipse | eclipse public {L} {V}2(?: 0)?
epl-1 | eclipse | eclipse public {L} {V}1(?: 0)?
epl-2 | epl | epl ?{V}2(?: 0)?
epl | eclipse | eclipse public {L}
edl-1 | eclipse | eclipse distribution {L}(?: {V}1(?: 0)?)?
eupl-1-2 | eupl | eupl ?{V}1 2
eupl | european | european union public {L}(?: {V}1 [012])?
cddl-1-1 | cddl | cddl ?{V}1 1
cddl-1 | cddl | cddl(?: ?{V}1(?: 0)?)?
cddl-1 | distribution | common development and distribution {L}(?: {V}1(?: 0)?)?
cpl-1 | common | common public {L}(?: {V}1(?: 0)?)?
artistic-2 | artistic | artistic {L} {V}2(?: 0)?
artistic | artistic | (?:perl )?artistic {L}
boost-1 | boost | boost software {L}(?: {V}1(?: 0)?)?
zlib | zlib | zlib(?: libpng)? {L}
libpng | libpng | libpng {L}
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
python-2 | python | (?:python software foundation|psf|python) {L}(?: {V}2(?: 0)?)?
php-3 | php | php {L}(?: {V}3(?: 0[01]?)?)?
ruby | ruby | ruby {L}
postgresql | postgresql | postgresql {L}
openssl | openssl | openssl {L}
openldap | openldap | openldap public {L}
ms-pl | microsoft | microsoft public {L}
ms-rl | microsoft | microsoft reciprocal {L}
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? {L}
ofl-1-1 | font | (?:sil )?open font {L}(?: {V}1 1)?
ofl-1-1 | ofl | (?:sil )?ofl(?: ?{V}1 1)?
osl-3 | open | open software {L}(?: {V}3(?: 0)?)?
afl-3 | academic | academic free {L}(?: {V}3(?: 0)?)?
upl-1 | universal | universal permissive {L}(?: {V}1(?: 0)?)?
ecl-2 | educational | educational community {L}(?: {V}2(?: 0)?)?
bsl-1-1 | business | business source {L}(?: {V}1 1)?
sspl-1 | server | server side public {L}(?: {V}1)?
elastic-2 | elastic | elastic {L}(?: {V}2(?: 0)?)?
odbl-1 | database | (?:odc )?open database {L}(?: {V}1(?: 0)?)?
odbl-1 | odbl | odbl(?: ?{V}1(?: 0)?)?
odc-by-1 | commons | open data commons attribution {L}(?: {V}1(?: 0)?)?
pddl-1 | domain | (?:odc )?public domain dedication and {L}(?: {V}1(?: 0)?)?
cdla-permissive | data | community data {L} agreement permissive(?: {V}[12](?: 0)?)?
cdla-sharing | data | community data {L} agreement sharing(?: {V}1(?: 0)?)?
ogl-uk-3 | government | open government {L}(?: {V}3(?: 0)?)?
openrail | openrail | (?:creativeml |bigscience |bigcode )?open ?rail(?: m)?(?: {L})?
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0 | creative | creative commons zero(?: {V}1(?: 0)?)?
"""

# The parts of a Creative Commons licence: label, initials, words.
COMMONS_TERMS = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
]

# ``label | keyword | words``: sentences of the licences themselves, and other notices.
NOTICES = r"""
mit | granted | permission is hereby granted free of charge to any person obtaining a copy
isc | granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | altered | altered source versions must be plainly marked as such
boost-1 | machine | machine executable object code generated by a source language processor
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | want | do what the fuck you want to public licen[sc]e
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl | copyleft | this is free software and comes with absolutely no warranty copyleft
mpl-2 | mozilla | subject to the terms of the mozilla public licen[sc]e v(?:ersion)? ?2(?: 0)?
apache-2 | apache | (?:https? )?www apache org licen[sc]es licen[sc]e 2 0
gpl | gnu | (?:https? )?www gnu org licen[sc]es(?: gpl)?
mit | opensource | (?:https? )?opensource org licen[sc]es mit
cc-by-nc-nd | creativecommons | creativecommons org licen[sc]es by nc nd(?: [1-4] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licen[sc]es by nc sa(?: [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licen[sc]es by nc(?: [1-4] [05])?
cc-by-nd | creativecommons | creativecommons org licen[sc]es by nd(?: [1-4] [05])?
cc-by-sa | creativecommons | creativecommons org licen[sc]es by sa(?: [1-4] [05])?
cc-by | creativecommons | creativecommons org licen[sc]es by(?: [1-4] [05])?
cc0 | creativecommons | creativecommons org publicdomain zero(?: 1 0)?
public-domain | domain | (?:dedicated|released|placed|is|are) (?:to|into|in) the public domain
no-derivatives | derivative | no derivative works(?: are)? (?:allowed|permitted)
non-commercial | commercial | (?:for )?non ?commercial use only
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | rechte | alle rechte vorbehalten
all-rights-reserved | droits | tous droits réservés
all-rights-reserved | derechos | todos los derechos reservados
proprietary | proprietary | proprietary and confidential
proprietary | permission | may not be (?:copied|reproduced|distributed) without (?:the )?(?:prior )?(?:express )?(?:written )?permission
unknown | licensed | licensed under (?:the |a )?(?:terms of (?:the )?)?(?:[^ ]+ ){1,6}licen[sc]e
"""

GRANT = r"(?:licen[sc]ed|released|distributed|available|published|provided|shared|made available|covered) (?:by|under) (?:the |an |a )?(?:terms (?:and conditions )?of (?:the |an |a )?)?"


@dataclass(frozen=True)
class Rule:
    """A pattern over blank-joined words, tried only where ``keyword`` occurs; ``weight`` is how sure a match is."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    weight: float


def _rule(label: str, keyword: str, words: str, weight: float) -> Rule:
    return Rule(label, keyword.encode(), re.compile(f"(?<= )(?:{words})(?= )".encode()), weight)


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, in order of priority: tags, grants of a named licence, notices, then bare names."""
    names = _rows(NAMES)
    for label, initials, words in COMMONS_TERMS:
        names.append([label, "cc", rf"cc {initials}(?: {V}?[1-4] [05])?(?: international| unported)?"])
        names.append([label, "creative", rf"creative commons {words}(?: (?:[1-4] [05] )?(?:international|unported|generic))?(?: (?:public )?{L})?(?: {V}?[1-4] [05])?"])
    tags = [_rule(label, keyword, f"spdx {L} identifier (?:{name})", 1.0) for label, keyword, name in names]
    grants = [_rule(label, keyword, f"{GRANT}(?:{name})", 1.0) for label, keyword, name in names]
    *notices, unnamed = [_rule(*row, 0.9) for row in _rows(NOTICES)]
    return [*tags, *grants, *notices, *(_rule(*name, 0.6) for name in names), unnamed]
