"""Find personal data by weak supervision, with SQL functions only.

Patterns propose spans. Labelers of three kinds then vote on each span: strict
patterns with checksums, gazetteers (known prefixes, domains and names), and
the words around it. Nobody has labelled the corpus, so expectation-
maximisation estimates from the agreement of the votes how reliable each
labeler is, and how likely each span is real. A logistic regression trained on
these probabilities is the final span classifier.

Spans of the base kinds that pass their format test always stay. The
classifier decides on the other proposals. Estimation needs only the number of
spans per combination of kind and votes, a table of a few hundred rows at any
corpus size.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans with equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("national_phone", "ssn", "iban", "name")
KINDS = BASE_KINDS + ADDED_KINDS

GIVEN_NAMES = "James|John|Robert|Michael|David|Mary|Patricia|Jennifer|Linda|Elizabeth|Anna|Maria|Carmen|Jose|Juan|Pierre|Jean|Marie|Claire|Hans|Peter|Klaus|Ursula|Sabine"
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme"

# A possessive part gives the same matches as a greedy one here, in linear time.
# An e-mail address starts where its run of characters does, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of fewer digits cannot pass, so they aren't proposed.
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "national_phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "iban": r"(?=[A-Z]{2}[0-9])\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"(?=[A-Z])\b(?:(?:{TITLES})\.? |(?:{GIVEN_NAMES}) )[A-Z][a-z]++(?: [A-Z][a-z]++)?",
}
# A text without this substring or pattern cannot match, which is cheaper to see.
NEEDS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
    "phone": "+",
    "national_phone": "[0-9]{3}[ .-][0-9]{4}",
    "ssn": "[0-9]-[0-9]{2}-[0-9]",
    "iban": "[A-Z]{2}[0-9]{2}",
    "name": r"[A-Z][a-z]+\.? [A-Z][a-z]",
}

IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
SSN_PARTS = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|uk|eu|io)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-4]|3[69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "national_phone": r"^\(?[2-9]",
    "ssn": r"^[0-8]",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "name": rf"\b(?:{GIVEN_NAMES})\b",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|address|server|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|portable)\b",
    "national_phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|portable)\b",
    "ssn": r"(?i)\b(?:ssn|social security)\b",
    "iban": r"(?i)\b(?:iban|account|konto|compte|cuenta)\b",
    "name": r"(?i)\b(?:name|contact|patient|dear|sincerely|signed|born)\b",
}
OTHER_NUMBER = r"(?i)\b(?:version|isbn|issn|order|invoice|serial|part|figure|doi|page)\b"
LABELERS = ("pattern", "gazetteer", "context")
CONTEXT_CHARS = 40
EM_STEPS = 200
ACCEPT = 0.5


def proposed(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern as ``(kind, start, end, value, before)``.

    Splitting a text at a pattern gives what stands between the matches. The
    running length of both gives each match's offset in code points.
    """
    pattern, need = F.lit(PATTERNS[kind]), NEEDS[kind]
    possible = text.contains(need) if len(need) == 1 else text.rlike(need)
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, PATTERNS[kind], -1).alias("gaps"))

    def placed(parts: Column) -> Column:
        pairs = F.zip_with(parts["values"], F.slice(parts["gaps"], 1, F.size(parts["values"])), lambda v, g: F.struct(v.alias("v"), g.alias("g")))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(_PROPOSED).alias("spans"))

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["g"])
            end = start + F.length(pair["v"])
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                pair["v"].alias("value"), F.right(pair["g"], F.lit(CONTEXT_CHARS)).alias("before"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(pairs, empty, add, lambda state: state["spans"])

    # The one-element array binds the matches to a name, so that they are found once.
    return F.when(possible, F.flatten(F.transform(F.array(found), placed))).otherwise(F.array().cast(_PROPOSED))


_PROPOSED = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def well_formed(span: Column) -> Column:
    """Whether a proposed span passes the format test of its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(IP_PARTS))
        .when(span["kind"] == "card", F.when(count.between(12, 19), passes_luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", count.between(9, 15))
        .when(span["kind"] == "ssn", span["value"].rlike(SSN_PARTS))
        .otherwise(True)
    )


def _by_kind(span: Column, patterns: dict[str, str], value: Column) -> Column:
    test = F.lit(False)
    for kind, pattern in patterns.items():
        test = F.when(span["kind"] == kind, value.rlike(pattern)).otherwise(test)
    return test


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for no opinion."""
    return {
        "pattern": F.when(well_formed(span), 1).otherwise(-1),
        "gazetteer": F.when(_by_kind(span, GAZETTEER, span["value"]), 1).otherwise(-1),
        "context": F.when(_by_kind(span, CUES, span["before"]), 1).when(span["before"].rlike(OTHER_NUMBER), -1).otherwise(0),
    }


def estimate(counts: dict[tuple, int]) -> dict[tuple, float]:
    """The probability that spans with ``(kind, *votes)`` are real, by expectation-maximisation.

    Each labeler has its own vote frequencies for real and for other spans,
    and each kind its own share of real ones. One pseudo-count each keeps
    rare votes from deciding alone.
    """
    kinds = sorted({key[0] for key in counts})
    share = dict.fromkeys(kinds, 0.7)
    # At first a labeler is taken to be right more often than not.
    chance = {(n, vote, real): {1: 0.6, 0: 0.25, -1: 0.15}[vote if real else -vote] for n, vote, real in product(range(len(LABELERS)), (-1, 0, 1), (True, False))}
    belief: dict[tuple, float] = {}
    for _ in range(EM_STEPS):
        before = belief
        belief = {}
        for key in counts:
            yes = share[key[0]] * math.prod(chance[n, vote, True] for n, vote in enumerate(key[1:]))
            no = (1 - share[key[0]]) * math.prod(chance[n, vote, False] for n, vote in enumerate(key[1:]))
            belief[key] = yes / (yes + no)
        if before and max(abs(belief[k] - before[k]) for k in belief) < 1e-9:
            break
        weight = {(key, real): n * (belief[key] if real else 1 - belief[key]) for key, n in counts.items() for real in (True, False)}
        for kind in kinds:
            own = [key for key in counts if key[0] == kind]
            share[kind] = (0.7 + sum(weight[key, True] for key in own)) / (1 + sum(counts[key] for key in own))
        for n, vote, real in chance:
            agreeing = sum(weight[key, real] for key in counts if key[1 + n] == vote)
            chance[n, vote, real] = (1 + agreeing) / (3 + sum(weight[key, real] for key in counts))
    return belief


def _features(kind: str, ballot: tuple[int, ...]) -> list[float]:
    return [float(kind == k) for k in KINDS] + [float(vote) for vote in ballot]


class SpanClassifier:
    """A linear model over a span's kind and votes."""

    def __init__(self, weights: list[float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.intercept)
        for kind, weight in zip(KINDS, self.weights):
            score = score + F.when(span["kind"] == kind, weight).otherwise(0.0)
        for vote, weight in zip(votes(span).values(), self.weights[len(KINDS) :]):
            score = score + vote * F.lit(weight)
        return score >= math.log(ACCEPT / (1 - ACCEPT))


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda a: ~F.exists(others, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Estimate labeler reliabilities over all texts and train the span classifier on the result."""
    base, added = (F.concat(*[proposed(F.col("text"), kind) for kind in kinds]) for kinds in (BASE_KINDS, ADDED_KINDS))
    # Parts of a base span are no evidence on other kinds.
    joint = F.transform(F.array(F.struct(base.alias("base"), added.alias("added"))), lambda p: F.concat(p["base"], _apart(p["added"], F.filter(p["base"], well_formed))))
    spans = documents.select(F.explode(F.flatten(joint)).alias("span"))
    ballots = spans.select("span.kind", *[vote.alias(name) for name, vote in votes(F.col("span")).items()])
    counts = {tuple(row[:-1]): row[-1] for row in ballots.groupBy("kind", *LABELERS).count().collect()}
    if not counts:
        return SpanClassifier([0.0] * (len(KINDS) + len(LABELERS)), 0.0)
    rows = []
    for (kind, *ballot), belief in estimate(counts).items():
        features, count = Vectors.dense(_features(kind, tuple(ballot))), counts[(kind, *ballot)]
        rows += [(features, 1.0, count * belief), (features, 0.0, count * (1 - belief))]
    table = documents.sparkSession.createDataFrame([row for row in rows if row[2] > 0], ["features", "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, family="binomial").fit(table)
    return SpanClassifier([float(w) for w in model.coefficients], float(model.intercept))


def personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    """The personal data of ``text`` as spans by start, then kind; empty for null and empty texts.

    Well-formed spans of the base kinds always count. Others count if the
    classifier accepts them and they don't overlap one of the former.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.filter(F.concat(*[proposed(text, kind) for kind in BASE_KINDS]), well_formed)
    added = F.filter(F.concat(*[proposed(text, kind) for kind in ADDED_KINDS]), classifier.accepts)
    ranks = {kind: rank for rank, kind in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])

    def merged(parts: Column) -> Column:
        free = _apart(parts["added"], parts["base"])
        keyed = F.transform(
            F.concat(parts["base"], free),
            lambda s: F.struct(s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.flatten(F.transform(F.array(F.struct(base.alias("base"), added.alias("added"))), merged))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first is written."""

    def cover(state: Column, span: Column) -> Column:
        mark = F.concat(
            state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        free = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(free, mark).otherwise(state["out"]).alias("out"))

    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, empty, cover, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
