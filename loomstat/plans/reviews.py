"""Product review analytics: tokens, vocabulary, TF-IDF and grouped review statistics.

A document is a review row with a non-null body. Statistics that define the vocabulary
(tf, df, N) count every row, repeats included; per-review outputs are keyed by
``review_id`` and list each review once (rows sharing a review_id are identical copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import (STOP_WORDS_ENGLISH, WORD_PATTERN, bigrams,
                                     remove_stop_words, review_tokens, words)
from loomstat.operators.features import (DEFAULT_MIN_DF, DEFAULT_VOCABULARY_SIZE, Corpus,
                                         fit_vocabulary, idf_table, term_counts_long,
                                         term_statistics, tfidf_long)
from loomstat.operators.partitioning import DOCUMENTS_PER_TASK, ensure_parallelism
from loomstat.operators.rank import top_k, top_k_per_group
from loomstat.sources.partitioned import scan_partition
from loomstat.sources.tables import read_table

TABLE = "product_reviews"
TOP_K = 20

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS_ENGLISH)

# DuckDB forms of the review tokens: kept words, then bigrams of adjacent kept words.
_TOKENS_CTE = f"""
WITH kept AS (
  SELECT review_id, product_category,
         list_filter(regexp_extract_all(lower(review_body), '{WORD_PATTERN}'),
                     lambda w: NOT list_contains([{_STOP_LIST}], w)) AS w
  FROM product_reviews WHERE review_body IS NOT NULL
),
tok AS (
  SELECT review_id, product_category, w,
         list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) AS bg
  FROM kept
)
"""

REVIEW_TOKENS_SQL = _TOKENS_CTE + """
SELECT DISTINCT review_id, list_concat(w, bg) AS tokens FROM tok
"""

TOKEN_COUNTS_SQL = _TOKENS_CTE + """
SELECT DISTINCT review_id, CAST(len(w) + len(bg) AS INTEGER) AS n_tokens FROM tok
"""

_VOCAB_CTE = _TOKENS_CTE + """
, docs AS (SELECT row_number() OVER () AS doc, review_id, list_concat(w, bg) AS tokens FROM tok),
occ AS (SELECT doc, review_id, unnest(tokens) AS term FROM docs),
stats AS (SELECT term, count(*) AS tf, count(DISTINCT doc) AS df FROM occ GROUP BY term),
vocab AS (SELECT term, tf, df FROM stats WHERE df >= 2)
"""

VOCABULARY_SQL = _VOCAB_CTE + """
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, term, tf, df
FROM vocab
"""

TERM_IDF_SQL = _VOCAB_CTE + """
SELECT term, df, ln(((SELECT count(*) FROM docs) + 1) / (df + 1)) AS idf FROM vocab
"""

_UNIQUE_COUNTS = """
, udocs AS (SELECT DISTINCT review_id, tokens FROM docs),
uocc AS (SELECT review_id, unnest(tokens) AS term FROM udocs),
counts AS (SELECT review_id, term, count(*) AS count FROM uocc WHERE term IN (SELECT term FROM vocab)
           GROUP BY review_id, term)
"""

TERM_COUNTS_SQL = _VOCAB_CTE + _UNIQUE_COUNTS + """
SELECT review_id, term, count FROM counts
"""

TFIDF_SQL = _VOCAB_CTE + _UNIQUE_COUNTS + """
SELECT c.review_id, c.term,
       c.count * ln(((SELECT count(*) FROM docs) + 1) / (v.df + 1)) AS weight
FROM counts c JOIN vocab v USING (term)
"""

TOP_BIGRAMS_SQL = _TOKENS_CTE + """
, d AS (SELECT row_number() OVER () AS doc, bg FROM tok),
o AS (SELECT doc, unnest(bg) AS bigram FROM d),
s AS (SELECT bigram, count(*) AS n, count(DISTINCT doc) AS df FROM o GROUP BY bigram)
SELECT bigram, n, df FROM s ORDER BY n DESC, bigram LIMIT 20
"""

TOP_WORDS_PER_CATEGORY_SQL = _TOKENS_CTE + """
, o AS (SELECT product_category, unnest(w) AS word FROM tok),
c AS (SELECT product_category, word, count(*) AS n FROM o GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY n DESC, word) AS rk FROM c)
SELECT product_category, word, n FROM r WHERE rk <= 20
"""

TOP_PRODUCTS_SQL = """
WITH u AS (SELECT DISTINCT review_id, product_id, star_rating FROM product_reviews),
p AS (SELECT product_id, count(*) AS n_reviews, avg(star_rating) AS mean_rating
      FROM u GROUP BY product_id)
SELECT * FROM p ORDER BY n_reviews DESC, product_id LIMIT 20
"""

RATING_BY_CATEGORY_SQL = """
WITH u AS (SELECT DISTINCT review_id, product_category, star_rating, verified_purchase
           FROM product_reviews)
SELECT product_category, count(*) AS n_reviews, avg(star_rating) AS mean_rating,
       avg(CASE WHEN verified_purchase = 'Y' THEN 1.0 ELSE 0.0 END) AS verified_share
FROM u GROUP BY product_category
"""


def with_body(reviews: DataFrame) -> DataFrame:
    """Review rows that are documents: those with a non-null body (empty bodies stay)."""
    return reviews.where(F.col("review_body").isNotNull())


def spread_documents(reviews: DataFrame) -> DataFrame:
    """Reviews with a body, in as many tasks as counting their terms needs."""
    return with_body(ensure_parallelism(reviews, rows_per_task=DOCUMENTS_PER_TASK))


def unique_reviews(reviews: DataFrame, cols: list[str]) -> DataFrame:
    """One row per review_id over ``cols`` (which include review_id).

    Rows sharing a review_id are copies, so any of them will do. The rows end up spread by
    review_id, which later groupings by review reuse.
    """
    spread = ensure_parallelism(reviews.select(*cols), key="review_id", rows_per_task=DOCUMENTS_PER_TASK)
    return spread.dropDuplicates(["review_id"])


def tokenize(reviews: DataFrame, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """``tokens``: lower-case words without stop words, followed by their bigrams."""
    return reviews.select(*keep, review_tokens("review_body").alias("tokens"))


def review_tokens_table(reviews: DataFrame) -> DataFrame:
    """review_id, tokens for every review with a body, each review once."""
    docs = unique_reviews(with_body(reviews), ["review_id", "review_body"])
    return tokenize(docs)


def review_token_counts(reviews: DataFrame) -> DataFrame:
    """review_id, n_tokens (words plus bigrams, so 0 or odd)."""
    return review_tokens_table(reviews).select("review_id",
                                               F.size("tokens").cast("int").alias("n_tokens"))


def review_corpus(spark: SparkSession, reviews: DataFrame, min_df: int = DEFAULT_MIN_DF,
                  max_size: int = DEFAULT_VOCABULARY_SIZE) -> Corpus:
    """Vocabulary and document count over every review row with a body (repeats included)."""
    return fit_vocabulary(spark, tokenize(spread_documents(reviews)), min_df=min_df, max_size=max_size)


def review_vocabulary(spark: SparkSession, reviews: DataFrame, min_df: int = DEFAULT_MIN_DF,
                      max_size: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Terms in at least ``min_df`` review documents, indexed by descending total frequency."""
    return review_corpus(spark, reviews, min_df, max_size).vocabulary


def review_term_idf(corpus: Corpus) -> DataFrame:
    """term, df, idf over all documents (repeats and documents without terms included)."""
    return idf_table(corpus.vocabulary, corpus.n_docs).select("term", "df", "idf")


def review_term_counts(vocabulary: DataFrame, reviews: DataFrame) -> DataFrame:
    """review_id, term, count for vocabulary terms present in each review."""
    return term_counts_long(review_tokens_table(reviews), vocabulary, "review_id")


def review_tfidf(corpus: Corpus, reviews: DataFrame) -> DataFrame:
    """review_id, term, weight = count × idf, unnormalised."""
    counts = review_term_counts(corpus.vocabulary, reviews)
    return tfidf_long(counts, idf_table(corpus.vocabulary, corpus.n_docs), "review_id")


def top_bigrams(reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent bigrams (after stop-word removal) with n and df."""
    kept = spread_documents(reviews).select(
        remove_stop_words(words("review_body")).alias("words")).select(bigrams("words").alias("tokens"))
    stats = term_statistics(kept).withColumnRenamed("term", "bigram").withColumnRenamed("tf", "n")
    return top_k(stats, "n", k, tie_break="bigram").select("bigram", "n", "df")


def top_words_per_category(reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per product category, the ``k`` most frequent non-stop words."""
    occ = spread_documents(reviews).select(
        "product_category", F.explode(remove_stop_words(words("review_body"))).alias("word"))
    counts = occ.groupBy("product_category", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, "product_category", "n", k, tie_break="word")


def top_products(reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products with the most distinct reviews and their mean star rating."""
    u = unique_reviews(reviews, ["review_id", "product_id", "star_rating"])
    per_product = (u.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("star_rating").alias("mean_rating")))
    return top_k(per_product, "n_reviews", k, tie_break="product_id")


def rating_by_category(reviews: DataFrame) -> DataFrame:
    """Per category: distinct reviews, mean star rating and share of verified purchases."""
    u = unique_reviews(reviews, ["review_id", "product_category", "star_rating", "verified_purchase"])
    verified = F.when(F.col("verified_purchase") == "Y", 1.0).otherwise(0.0)
    return (u.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("star_rating").alias("mean_rating"),
                 F.avg(verified).alias("verified_share")))


def token_count_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: reviews with a body, approximate median and 99th percentile of tokens."""
    docs = unique_reviews(with_body(reviews), ["review_id", "product_category", "review_body"])
    lengths = docs.select(
        "product_category", F.size(review_tokens("review_body")).alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.5, 0.99], accuracy)
    return (lengths.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("product_category", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p99")))


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def review_tokens_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_tokens_table(_reviews(spark, base_dir))


def review_token_counts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_token_counts(_reviews(spark, base_dir))


def review_vocabulary_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_vocabulary(spark, _reviews(spark, base_dir))


def review_term_idf_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_term_idf(review_corpus(spark, _reviews(spark, base_dir)))


def review_term_counts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = _reviews(spark, base_dir)
    return review_term_counts(review_vocabulary(spark, reviews), reviews).select(
        "review_id", "term", "count")


def review_tfidf_from(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = _reviews(spark, base_dir)
    return review_tfidf(review_corpus(spark, reviews), reviews).select(
        "review_id", "term", "weight")


def top_bigrams_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_bigrams(_reviews(spark, base_dir))


def top_words_per_category_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_category(_reviews(spark, base_dir))


def top_products_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(_reviews(spark, base_dir))


def rating_by_category_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_by_category(_reviews(spark, base_dir))


def token_count_quantiles_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_count_quantiles(_reviews(spark, base_dir))


# Columns of the review dump, in their export order.
REVIEW_COLUMNS = ["review_id", "marketplace", "customer_id", "product_id", "product_parent",
                  "product_title", "product_category", "star_rating", "helpful_votes",
                  "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
                  "review_date"]


def scan_category(spark: SparkSession, base_path: str, category: str = "Electronics") -> DataFrame:
    """Read one category folder of the category-partitioned review dataset, keeping the
    category column (only that folder is listed and read)."""
    return scan_partition(spark, base_path, "product_category", category).select(*REVIEW_COLUMNS)


MONTHLY_TREND_SQL = """
WITH u AS (SELECT DISTINCT review_id, product_category, star_rating, review_date
           FROM product_reviews WHERE review_date IS NOT NULL),
m AS (SELECT product_category, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews,
             avg(star_rating) AS mean_rating
      FROM u GROUP BY ALL)
SELECT *, CAST(sum(n_reviews) OVER (PARTITION BY product_category ORDER BY month) AS BIGINT) AS total_so_far FROM m
"""


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Per category and month: new reviews, their mean rating and all reviews so far.

    Reviews without a date are left out. Only the monthly counts are put in order.
    """
    dated = unique_reviews(reviews.where(F.col("review_date").isNotNull()),
                           ["review_id", "product_category", "star_rating", "review_date"])
    months = (dated.groupBy("product_category", F.trunc("review_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("star_rating").alias("mean_rating")))
    so_far = Window.partitionBy("product_category").orderBy("month")
    return months.withColumn("total_so_far", F.sum("n_reviews").over(so_far))


def monthly_trend_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_trend(read_table(spark, base_dir, TABLE))
