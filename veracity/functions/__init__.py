"""Native column expressions: text cleaning, labels and scores."""

from veracity.functions.labels import (
    CLASS_NAMES,
    LABEL_WORDS,
    NULL_MARKERS,
    decode_label,
    label_is_valid,
    mapped_label,
    normalize_label,
    null_markers_to_null,
)
from veracity.functions.scores import (
    logits_argmax,
    margin_confidence,
    margin_prediction,
    softmax_top_probability,
)
from veracity.functions.text import (
    clean_text,
    collapse_whitespace,
    keep_letters,
    lowercase_text,
    ngrams,
    strip_html,
    strip_urls,
    strip_whitespace,
    tfidf_tokens,
    whitespace_tokens,
    word_tokens,
)

__all__ = [
    "CLASS_NAMES", "LABEL_WORDS", "NULL_MARKERS", "clean_text", "collapse_whitespace", "decode_label",
    "keep_letters", "label_is_valid", "logits_argmax", "lowercase_text", "mapped_label", "margin_confidence",
    "margin_prediction", "ngrams", "normalize_label", "null_markers_to_null", "softmax_top_probability",
    "strip_html", "strip_urls", "strip_whitespace", "tfidf_tokens", "whitespace_tokens", "word_tokens",
]
