"""Column expressions shared by batch jobs, streaming jobs and SQL."""

from loomstat.functions.text import (
    WORD_PATTERN,
    STOP_WORDS_ENGLISH,
    words,
    remove_stop_words,
    bigrams,
    review_tokens,
    hashtags,
    split_on_space,
    flatten_whitespace,
    token_text,
)
from loomstat.functions.geo import BoundingBox, PHILIPPINES_BOX, in_box, location_label

__all__ = [
    "WORD_PATTERN",
    "STOP_WORDS_ENGLISH",
    "words",
    "remove_stop_words",
    "bigrams",
    "review_tokens",
    "hashtags",
    "split_on_space",
    "flatten_whitespace",
    "token_text",
    "BoundingBox",
    "PHILIPPINES_BOX",
    "in_box",
    "location_label",
]
