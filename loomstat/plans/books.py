"""Word statistics over the lines of books.

Words are lower-cased maximal runs of ASCII letters, digits and underscore; stop words are
kept. Counting explodes each line into words and aggregates with a per-task partial count,
so frequent words ("the") cost one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import words
from loomstat.operators.rank import top_k, top_k_per_group
from loomstat.operators.words import total_words, with_frequency, word_counts
from loomstat.sources.delimited import scan_text_lines
from loomstat.sources.tables import read_table

TABLE = "book_lines"
TOP_K = 20

_WORDS_CTE = """
WITH w AS (
  SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word, book_title
  FROM book_lines
)
"""

WORD_COUNTS_SQL = _WORDS_CTE + """
SELECT word, count(*) AS n FROM w GROUP BY word
"""

WORD_TOTAL_SQL = _WORDS_CTE + """
SELECT CAST(count(word) AS BIGINT) AS total FROM w
"""

WORD_FREQUENCY_SQL = _WORDS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n, n / (SELECT sum(n) FROM c) AS frequency FROM c
"""

TOP_WORDS_SQL = _WORDS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n, n / (SELECT sum(n) FROM c) AS frequency
FROM c ORDER BY n DESC, word LIMIT 20
"""

TOP_WORDS_PER_BOOK_SQL = _WORDS_CTE + """
, c AS (SELECT book_title, word, count(*) AS n FROM w GROUP BY book_title, word),
t AS (SELECT book_title, sum(n) AS total FROM c GROUP BY book_title),
r AS (SELECT c.*, row_number() OVER (PARTITION BY book_title ORDER BY n DESC, word) AS rk FROM c)
SELECT r.book_title, r.word, r.n, r.n / t.total AS frequency
FROM r JOIN t USING (book_title) WHERE rk <= 20
"""


def book_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every word over all lines: word, n."""
    return word_counts(lines, text_col)


def book_word_total(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row: total word occurrences over all lines (blank lines add 0)."""
    return total_words(word_counts(lines, text_col))


def book_word_frequency(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Every word with its count and its share of all words."""
    return with_frequency(word_counts(lines, text_col))


def top_words(lines: DataFrame, k: int = TOP_K, text_col: str = "value") -> DataFrame:
    """The ``k`` most frequent words with their share of all words, most frequent first.

    The ranking is a bounded top-k over the aggregated counts; ties at the cut go to the
    alphabetically first words.
    """
    counts = word_counts(lines, text_col)
    return with_frequency_top(counts, k)


def with_frequency_top(counts: DataFrame, k: int) -> DataFrame:
    total = counts.agg(F.sum("n")).scalar()
    return (top_k(counts, "n", k, tie_break="word")
            .select("word", "n", (F.col("n") / total).alias("frequency")))


def top_words_per_book(lines: DataFrame, k: int = TOP_K, text_col: str = "value",
                       book_col: str = "book_title") -> DataFrame:
    """Per book, its ``k`` most frequent words and their share of that book's words."""
    counts = word_counts(lines, text_col, group=[book_col])
    best = top_k_per_group(counts, book_col, "n", k, tie_break="word")
    totals = counts.groupBy(book_col).agg(F.sum("n").alias("_total"))
    return (best.join(totals, book_col)
            .select(book_col, "word", "n", (F.col("n") / F.col("_total")).alias("frequency")))


def scan_book(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file as one row per line (``value``), terminators removed."""
    return scan_text_lines(spark, path, line_sep="\n")


def word_counts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_word_counts(read_table(spark, base_dir, TABLE).select("value"))


def word_total_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_word_total(read_table(spark, base_dir, TABLE).select("value"))


def word_frequency_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_word_frequency(read_table(spark, base_dir, TABLE).select("value"))


def top_words_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(read_table(spark, base_dir, TABLE).select("value"))


def top_words_per_book_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_book(read_table(spark, base_dir, TABLE).select("book_title", "value"))


CONCORDANCE_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word, book_title, line_no
           FROM book_lines)
SELECT word, book_title, count(*) AS n, list_sort(list_distinct(list(line_no))) AS line_nos
FROM w GROUP BY word, book_title
"""


def concordance(lines: DataFrame) -> DataFrame:
    """For every word and book: its occurrences and the numbers of the lines that hold it.

    Occurrences are first counted per line, so the lists grow with lines, not with words.
    """
    per_line = (lines.select("book_title", "line_no", F.explode(words("value")).alias("word"))
                .groupBy("word", "book_title", "line_no").agg(F.count(F.lit(1)).alias("n")))
    return (per_line.groupBy("word", "book_title")
            .agg(F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos")))


def concordance_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return concordance(read_table(spark, base_dir, TABLE))
