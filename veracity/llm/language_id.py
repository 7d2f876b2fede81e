"""Identify a text's language with character language models.

Each language gets an interpolated Kneser-Ney model over runs of four letters.
A text goes to the language whose model needs the fewest bits per letter
(length-normalised cross-entropy). It is rejected if even that model needs
far more bits than for its own language's texts.

The models are small: n-gram hashes in sorted arrays with one column of
log-probabilities per language, so one binary search per letter serves all
languages. They are fitted on a bounded sample of labelled rows
(``SAMPLE_CHARS`` per language). Every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.llm.word_ids import give_back_memory

ORDER = 4
# Bits of a letter's hash; four letters fill one 64-bit n-gram hash.
LETTER_BITS = 16
UNKNOWN = "und"
# Expected characters per language in the fitting sample.
SAMPLE_CHARS = 2_000_000
# One in so many sampled texts calibrates the scores instead of filling the counts.
CALIBRATION_SHARE = 5
# Letters after which differences between texts outweigh chance within a text.
STEADY_LETTERS = 400
# Share of calibration texts that set the rejection limit; the few above it may be mislabelled or junk.
REJECT_QUANTILE = 0.99
# Room above that quantile before a text is rejected.
REJECT_MARGIN = 1.5
# Characters scored at once.
BLOCK_CHARS = 1 << 19


@cache
def _letter_hashes() -> np.ndarray:
    """By code point: 0 if it is no letter, else a 16-bit hash that is unique below 65,535."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, points % 0xFFFF + 1, 0).astype(np.uint16)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes that end at each kept character of ``texts``, and the number of its text.

    Texts are lower-cased. Anything between letters counts as one blank.
    """
    opening = "\0" * (ORDER - 1)
    lowered = [opening + t.lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    codes = _letter_hashes()[points]
    keep = codes > 0
    keep[1:] |= keep[:-1]
    keep |= points == 0
    codes, owner, scored = codes[keep].astype(np.uint64), owner[keep], points[keep] > 0
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << np.uint64(LETTER_BITS * back)
    return grams[scored], owner[scored]


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << LETTER_BITS * order) - 1) if order < ORDER else grams


def _context(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(LETTER_BITS)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Sorted n-gram hashes by order, with log2-probabilities and back-off weights per language."""

    languages: list[str]
    grams: dict[int, np.ndarray] = field(default_factory=dict)
    log_p: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    backoff: dict[int, np.ndarray] = field(default_factory=dict)
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None
    sharpness: float = 16.0

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per n-gram and one column per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -LETTER_BITS, np.float32)
        at, known = _lookup(self.grams[order], _suffix(grams, order))
        out = self.log_p[order][at]
        if not known.all():
            rest = grams[~known]
            at, seen = _lookup(self.contexts[order], _context(_suffix(rest, order)))
            out[~known] = self.log_probabilities(rest, order - 1) + np.where(seen[:, None], self.backoff[order][at], 0)
        return out

    def bits_per_letter(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text (rows) under each language (columns), and its scored letters."""
        bits, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for which, pieces in _blocks(texts):
            grams, owner = letter_runs(pieces)
            if len(grams):
                owner = which[owner]
                log_p = self.log_probabilities(grams)
                for k in range(len(self.languages)):
                    bits[:, k] -= np.bincount(owner, log_p[:, k], len(texts))
                letters += np.bincount(owner, _suffix(grams, 1) > 0, len(texts))
        return bits / np.maximum(letters, 1)[:, None], letters


def _blocks(texts: list[str]):
    """Texts grouped, and long ones cut, into blocks of about BLOCK_CHARS characters."""
    which, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), BLOCK_CHARS):
            piece = text[at : at + BLOCK_CHARS]
            which.append(number)
            pieces.append(piece)
            size += len(piece)
            if size >= BLOCK_CHARS:
                yield np.array(which), pieces
                which, pieces, size = [], [], 0
    if pieces:
        yield np.array(which), pieces


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Fit the models from each language's sorted distinct n-grams of the highest order and their counts."""
    models = LanguageModels(sorted(counts))
    seen = {ORDER: {lang: counts[lang] for lang in models.languages}}
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order, an n-gram counts once for each distinct letter before it.
        seen[order] = {
            lang: np.unique(_suffix(grams, order), return_counts=True) for lang, (grams, _) in seen[order + 1].items()
        }
    for order in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([g for g, _ in seen[order].values()]))
        contexts = np.unique(_context(grams))
        lower = models.log_probabilities(_suffix(grams, order - 1), order - 1) if order > 1 else None
        log_p = np.empty((len(grams), len(models.languages)), np.float32)
        backoff = np.zeros((len(contexts), len(models.languages)), np.float32)
        for k, lang in enumerate(models.languages):
            own, n = seen[order][lang]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at, _ = _lookup(contexts, _context(own))
            total = np.bincount(at, n, len(contexts))
            left_over = np.where(total > 0, discount * np.bincount(at, minlength=len(contexts)) / np.maximum(total, 1), 1)
            backoff[:, k] = np.log2(left_over)
            mine = np.zeros(len(grams))
            mine[np.searchsorted(grams, own)] = n - discount
            at, _ = _lookup(contexts, _context(grams))
            below = np.exp2(lower[:, k]) if order > 1 else 2.0**-LETTER_BITS
            log_p[:, k] = np.log2(mine / np.maximum(total[at], 1) + left_over[at] * below)
        models.grams[order], models.log_p[order] = grams, log_p
        models.contexts[order], models.backoff[order] = contexts, backoff
    return models


def _spread(letters: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / np.maximum(letters, 1) + 1 / STEADY_LETTERS)


def _calibrate(models: LanguageModels, bits: np.ndarray, letters: np.ndarray, true: np.ndarray) -> None:
    """Set the usual bits and rejection limit of each language, and how sharply scores follow bits."""
    count = len(models.languages)
    models.usual, models.limit = np.zeros(count), np.full(count, np.inf)
    for k in range(count):
        if (rows := true == k).any():
            models.usual[k] = np.median(bits[rows, k])
            excess = (bits[rows, k] - models.usual[k]) / _spread(letters[rows])
            models.limit[k] = REJECT_MARGIN * max(1.0, np.quantile(excess, REJECT_QUANTILE, method="lower"))
    if len(true):
        losses = {s: -np.log(_posterior(bits, s)[np.arange(len(true)), true] + 1e-9).mean() for s in 2.0 ** np.arange(0, 8)}
        models.sharpness = min(losses, key=losses.get)


def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


class NoLabelledText(ValueError):
    """There is no labelled text to learn a language from."""


def known_language_models(labelled: DataFrame) -> LanguageModels:
    """As ``fit_language_models``, but without labelled text the result knows no language and names none."""
    try:
        return fit_language_models(labelled)
    except NoLabelledText:
        return LanguageModels([])


def fit_language_models(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels:
    """Fit and calibrate models on ``labelled (doc_id, text, lang)``; rows with a null text or lang don't count.

    About ``sample_chars`` characters per language are drawn by a hash of the
    row, so the driver holds n-gram counts of a bounded sample however large
    the table is. Raises NoLabelledText if no labelled text has a letter.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).where("chars > 0")
    shares = {r["lang"]: min(1.0, sample_chars / r["chars"]) for r in sizes.collect()}
    if not shares:
        raise NoLabelledText("no labelled text to learn from")
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20))
    sample = rows.where(F.length("text") > 0).where(draw < share * (1 << 20))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(CALIBRATION_SHARE))

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for _, pieces in _blocks(list(texts)):
                    grams, n = np.unique(letter_runs(pieces)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counted = sample.where(fold > 0).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        raise NoLabelledText("no labelled text to learn from")
    table["gram"] = table["gram"].to_numpy().view(np.uint64)
    table = table.sort_values(["lang", "gram"])
    models = kneser_ney({lang: (t["gram"].to_numpy(), t["n"].to_numpy()) for lang, t in table.groupby("lang")})

    held = sample.where((fold == 0) & F.col("lang").isin(models.languages))
    scores = held.select("lang", _cross_entropies(models)(F.col("text")).alias("s")).select("lang", "s.*").where("letters > 0").toPandas()
    bits = np.array(scores["bits"].tolist()).reshape(len(scores), len(models.languages))
    _calibrate(models, bits, scores["letters"].to_numpy(), np.searchsorted(models.languages, scores["lang"]).astype(int))
    return models


def _cross_entropies(models: LanguageModels):
    @F.pandas_udf("bits array<double>, letters double")
    def score(texts: pd.Series) -> pd.DataFrame:
        bits, letters = models.bits_per_letter(list(texts))
        return pd.DataFrame({"bits": list(bits), "letters": letters})

    return score


def identified_language(text: Column, models: LanguageModels) -> Column:
    """``(lang_pred, score, accepted, bits_per_letter)`` for ``text``.

    ``score`` is the calibrated probability of the language, from 0 to 1. Null
    texts and texts without a letter give ``und`` with score 0, not accepted;
    so do all texts if ``models`` knows no language.
    Equal cross-entropies go to the language that sorts first.
    """

    if not models.languages:
        none = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False), "bits_per_letter": F.lit(None).cast("double")}
        return F.struct(*[value.alias(name) for name, value in none.items()])

    @F.pandas_udf("lang_pred string, score double, accepted boolean, bits_per_letter double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        bits, letters = models.bits_per_letter([t or "" for t in texts])
        best = bits.argmin(axis=1)
        lowest, known = bits[np.arange(len(bits)), best], letters > 0
        excess = (lowest - models.usual[best]) / _spread(letters)
        give_back_memory()
        return pd.DataFrame(
            {
                "lang_pred": np.where(known, np.array(models.languages, object)[best], UNKNOWN),
                "score": np.where(known, _posterior(bits, models.sharpness).max(axis=1), 0.0),
                "accepted": known & (excess <= models.limit[best]),
                "bits_per_letter": np.where(known, lowest, np.nan),
            }
        )

    return identify(text)
