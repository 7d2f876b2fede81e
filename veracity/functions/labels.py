"""Column expressions for CSV null markers and class labels (0 = FAKE, 1 = REAL)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that CSV readers treat as missing, compared exactly.
NULL_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Word labels and their classes; matching is exact, so case and spaces matter.
LABEL_WORDS = {
    "fake": 0, "FAKE": 0, "False": 0, "FALSE": 0, "false": 0,
    "true": 1, "TRUE": 1, "True": 1,
}

CLASS_NAMES = {0: "FAKE", 1: "REAL"}

# A plain decimal number such as 0, 1.0 or .5, optionally signed.
# Decimal numbers exactly equal to 0 and to 1, as text: no rounding, no surrounding characters.
ZERO_PATTERN = r"\A[+-]?(0+([.]0*)?|[.]0+)\z"
ONE_PATTERN = r"\A[+]?0*1([.]0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_markers_to_null(c: Column | str, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Null for a cell equal to one of ``markers``; every other value unchanged."""
    c = _col(c)
    return F.when(c.isin(list(markers)), F.lit(None).cast("string")).otherwise(c)


def _word_map(words: Mapping[str, int]) -> Column:
    pairs = []
    for word, label in words.items():
        pairs += [F.lit(word), F.lit(int(label))]
    return F.create_map(*pairs)


def mapped_label(c: Column | str, words: Mapping[str, int] = LABEL_WORDS) -> Column:
    """The class of a raw label cell, or null when it is missing or maps to neither class.

    Missing means null or a CSV null marker. Words map through ``words``;
    otherwise a decimal number exactly equal to 0 or 1 gives that class.
    """
    raw = null_markers_to_null(c)
    by_number = F.when(raw.rlike(ZERO_PATTERN), F.lit(0)).when(raw.rlike(ONE_PATTERN), F.lit(1))
    return F.coalesce(F.try_element_at(_word_map(words), raw), by_number).cast("int")


def label_is_valid(c: Column | str, words: Mapping[str, int] = LABEL_WORDS) -> Column:
    """True when the cell is missing or maps to a class; false for any other value."""
    return null_markers_to_null(c).isNull() | mapped_label(c, words).isNotNull()


def normalize_label(c: Column | str, strict: bool = False, words: Mapping[str, int] = LABEL_WORDS) -> Column:
    """Integer class of a raw label. Invalid values give null, or fail the job when ``strict``."""
    label = mapped_label(c, words)
    if not strict:
        return label
    bad = F.concat(F.lit("label maps to neither class: "), F.coalesce(_col(c), F.lit("")))
    return F.when(label_is_valid(c, words), label).otherwise(F.raise_error(bad).cast("int"))


def decode_label(c: Column | str, names: Mapping[int, str] = CLASS_NAMES) -> Column:
    """Class name of an integer class; null for null or an unknown class."""
    pairs = []
    for label, name in names.items():
        pairs += [F.lit(int(label)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("int"))
