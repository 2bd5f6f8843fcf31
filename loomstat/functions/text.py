"""Text expressions: words, stop words, bigrams, hashtags and white-space flattening.

All are native Spark expressions (regular expressions and higher-order array functions),
so they run in the JVM on each row without Python workers, in batch and in streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore (Java's \w without the
# Unicode flag). Accented letters, apostrophes and emoji separate words: "Café don't a_1"
# gives caf, don, t, a_1.
WORD_PATTERN = r"[A-Za-z0-9_]+"

# Spark's default English stop-word list (pyspark.ml.feature.StopWordsRemover,
# loadDefaultStopWords("english")), 181 entries in its own order.
STOP_WORDS_ENGLISH = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case ``text`` and return every match of ``pattern`` in order, as an array.

    A null text gives null; text without words gives an empty array.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def remove_stop_words(word_array: Column | str, stop_words=STOP_WORDS_ENGLISH) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``)."""
    stop = list(stop_words)
    return F.filter(_col(word_array), lambda w: ~w.isin(stop))


def bigrams(word_array: Column | str) -> Column:
    """Each adjacent pair of words joined by one space; empty for fewer than two words.

    Pass a column reference (not a long expression): the array is read three times.
    """
    arr = _col(word_array)
    pairs = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(F.slice(arr, 1, pairs), F.slice(arr, 2, pairs),
                      lambda first, second: F.concat(first, F.lit(" "), second))


def review_tokens(text: Column | str, stop_words=STOP_WORDS_ENGLISH,
                  pattern: str = WORD_PATTERN) -> Column:
    """Words without stop words, followed by their bigrams: w words give 2w - 1 tokens.

    The kept-word array is computed once per row and bound to a lambda variable, so the
    bigram step reads it instead of re-running the regular expression.
    """
    kept = remove_stop_words(words(text, pattern), stop_words)
    return F.transform(F.array(kept), lambda w: F.concat(w, bigrams(w)))[0]


def split_on_space(text: Column | str) -> Column:
    """Pieces of ``text`` between single U+0020 spaces; adjacent spaces give empty pieces."""
    return F.split(_col(text), " ", -1)


def hashtags(text: Column | str) -> Column:
    """Raw hashtag tokens: pieces (split on single spaces) whose first character is '#'.

    Tags are kept as written: case, trailing punctuation, embedded tabs or line breaks and a
    lone '#' all stay.
    """
    return F.filter(split_on_space(text), lambda piece: piece.startswith("#"))


def flatten_whitespace(text: Column | str) -> Column:
    """Replace each newline, carriage return and tab by one space; runs are not collapsed."""
    return F.translate(_col(text), "\n\r\t", "   ")


def token_text(tokens: Column | str) -> Column:
    """Render a string array as ``[a, b, c d]`` (``[]`` when empty)."""
    return F.concat(F.lit("["), F.array_join(_col(tokens), ", "), F.lit("]"))
