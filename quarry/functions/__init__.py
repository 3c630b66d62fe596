"""Column expressions used throughout the package."""

from quarry.functions.text import (
    ENGLISH_STOP_WORDS,
    analyze,
    clean_text,
    remove_stop_words,
    token_counts,
    tokenize,
)
from quarry.functions.scoring import (
    idf_additive,
    idf_okapi,
    saturation,
    term_count,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "analyze",
    "clean_text",
    "remove_stop_words",
    "token_counts",
    "tokenize",
    "idf_additive",
    "idf_okapi",
    "saturation",
    "term_count",
]
