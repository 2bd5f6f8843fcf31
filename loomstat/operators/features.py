"""Vocabulary, term counts and TF-IDF over tokenised documents.

Everything is relational (explode, aggregate, join) and kept in long form
``(document, term, value)``; sparse vectors are built only as model input. The vocabulary
is capped at ``max_size`` terms, which bounds everything that is broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import materialize

DEFAULT_MIN_DF = 2
DEFAULT_VOCABULARY_SIZE = 262_144


def term_statistics(tokenized: DataFrame, tokens_col: str = "tokens",
                    count_documents: bool = False) -> DataFrame:
    """Per term: ``tf`` (occurrences over all documents) and ``df`` (documents holding it).

    One pass and one shuffle: each document emits one (term, 1, 0) per token and one
    (term, 0, 1) per distinct token, and both sums are combined per task before the shuffle.
    With ``count_documents`` each document also emits (null, 0, 1), so the row with a null
    term carries the number of documents, from the same pass over the text.
    """
    tokens = F.col(tokens_col)
    per_token = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"),
                                                       F.lit(0).alias("df")))
    per_doc = F.transform(F.array_distinct(tokens),
                          lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"),
                                             F.lit(1).alias("df")))
    parts = [per_token, per_doc]
    if count_documents:
        parts.append(F.array(F.struct(F.lit(None).cast("string").alias("term"),
                                      F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    events = tokenized.select(F.explode(F.concat(*parts)).alias("e")).select("e.*")
    return (events.groupBy("term")
            .agg(F.sum("tf").cast("bigint").alias("tf"), F.sum("df").cast("bigint").alias("df")))


def _frequency_bucket(tf: Column) -> Column:
    """One of at most 64 x 32 logarithmic buckets of total frequencies."""
    return F.floor(F.log2(tf) * 32)


def _lowest_bucket(qualified: DataFrame, max_size: int) -> int:
    """The bucket that holds the last term of a vocabulary of ``max_size`` terms."""
    sizes = qualified.groupBy(_frequency_bucket(F.col("tf")).alias("bucket")).count().collect()
    seen, lowest = 0, 0
    for bucket, count in sorted(sizes, reverse=True):
        seen, lowest = seen + count, bucket
        if seen >= max_size:
            break
    return lowest


def build_vocabulary(spark: SparkSession, stats: DataFrame, min_df: int = DEFAULT_MIN_DF,
                     max_size: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Terms with ``df >= min_df``, at most ``max_size`` of them by highest ``tf``, indexed
    0, 1, ... by ``tf`` descending (ties by term). Columns: term_index, term, tf, df.

    The qualifying terms are written to the checkpoint folder once, so the text is not
    tokenised again for each of the following steps. Counts of terms in a fixed number of
    frequency buckets find the cut, so that only terms at or above it are ranked; the final
    numbering sorts at most ``max_size`` rows. The vocabulary itself is written too,
    since it feeds several joins.
    """
    qualified = materialize(stats.where(F.col("df") >= min_df), spark, "qualified_terms")
    return _index_vocabulary(spark, qualified, max_size)


def _index_vocabulary(spark: SparkSession, qualified: DataFrame, max_size: int) -> DataFrame:
    lowest = _lowest_bucket(qualified, max_size)
    qualified = (qualified.where(_frequency_bucket(F.col("tf")) >= lowest)
                 .orderBy(F.col("tf").desc(), F.col("term").asc()).limit(max_size))
    w = Window.orderBy(F.col("tf").desc(), F.col("term").asc())
    vocab = qualified.select((F.row_number().over(w) - 1).cast("int").alias("term_index"),
                             "term", "tf", "df")
    return materialize(vocab, spark, "vocabulary")


@dataclass
class Corpus:
    """A fitted vocabulary and the number of documents it was counted over."""

    vocabulary: DataFrame
    n_docs: int


def fit_vocabulary(spark: SparkSession, tokenized: DataFrame, tokens_col: str = "tokens",
                   min_df: int = DEFAULT_MIN_DF,
                   max_size: int = DEFAULT_VOCABULARY_SIZE) -> Corpus:
    """Vocabulary (as ``build_vocabulary``) and document count from one pass over the tokens.

    The qualifying terms and the document-count row are written together, so IDF weights
    need no second scan of the text.
    """
    stats = term_statistics(tokenized, tokens_col, count_documents=True)
    kept = stats.where((F.col("df") >= min_df) | F.col("term").isNull())
    qualified = materialize(kept, spark, "qualified_terms")
    counted = qualified.where(F.col("term").isNull()).select("df").first()
    n_docs = int(counted.df) if counted else 0
    vocabulary = _index_vocabulary(spark, qualified.where(F.col("term").isNotNull()), max_size)
    return Corpus(vocabulary=vocabulary, n_docs=n_docs)


def idf_table(vocabulary: DataFrame, n_docs) -> DataFrame:
    """``idf = ln((N + 1) / (df + 1))`` per vocabulary term; ``n_docs`` is a number or a
    scalar column (for example a ``count`` subquery)."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return vocabulary.select("term_index", "term", "df",
                             F.log((n + 1) / (F.col("df") + 1)).alias("idf"))


def _counted(tokens: Column) -> Column:
    """Each distinct token with its number of occurrences: an array of (term, count).

    Equal tokens are neighbours in the sorted array, so a count is the distance between the ends
    of two runs.
    """
    def runs(s: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(s)), lambda i: ~F.get(s, i).eqNullSafe(F.get(s, i - 1)) | (i == F.size(s)))
        return F.transform(F.array(ends), lambda e: F.transform(e, lambda end, n: F.struct(
            F.get(s, end - 1).alias("term"),
            (end - F.when(n > 0, F.get(e, n - 1)).otherwise(0)).cast("long").alias("count"))))[0]

    return F.transform(F.array(F.array_sort(tokens)), lambda s: F.when(F.size(s) > 0, runs(s)))[0]


def term_counts_long(tokenized: DataFrame, vocabulary: DataFrame, id_col: str,
                     tokens_col: str = "tokens") -> DataFrame:
    """Occurrences of each vocabulary term per document: (id, term, term_index, count).

    Each row is a document. Its tokens are counted within the row, so a task keeps no more than
    one document at a time. The vocabulary is capped in size, so it is broadcast to the counts.
    ``explode_outer`` keeps Spark from inferring a ``size(tokens) > 0`` filter that it would push
    below the tokenising projection and so tokenise every document twice; the null term it yields
    for an empty document finds no vocabulary entry.
    """
    occ = tokenized.select(id_col, F.explode_outer(_counted(F.col(tokens_col))).alias("t")).select(id_col, "t.*")
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return occ.join(vocab, "term").select(id_col, "term", "term_index", "count")


def tfidf_long(counts: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """``weight = count * idf`` per (document, term); unnormalised, zero weights kept."""
    return (counts.join(F.broadcast(idf.select("term", "idf")), "term")
            .select(id_col, "term", "term_index", (F.col("count") * F.col("idf")).alias("weight")))


@dataclass
class TfIdfFeatures:
    """Model input for a document collection: the fitted vocabulary and feature vectors."""

    vocabulary: DataFrame
    terms: list[str]
    vectors: DataFrame


def tfidf_vectors(spark: SparkSession, tokenized: DataFrame, vocabulary: DataFrame,
                  tokens_col: str = "tokens", features_col: str = "features",
                  n_docs: int | None = None) -> TfIdfFeatures:
    """Sparse TF-IDF vectors (index = term_index) for every row of ``tokenized``.

    The vocabulary is capped, so its terms and document counts can be collected and shipped to
    the JVM-side count vectoriser. ``n_docs`` is the number of documents it was counted over
    (by default the rows of ``tokenized``).
    """
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
    from pyspark.ml.linalg import Vectors

    if n_docs is None:
        n_docs = tokenized.count()
    weighted = idf_table(vocabulary, n_docs).orderBy("term_index").select("term", "idf").collect()
    terms = [r.term for r in weighted]
    if not terms:
        raise ValueError("no term is found in enough documents")
    # All terms go to the JVM as one text: from_vocabulary sends them one by one, 15 s for 100,000 terms.
    split = spark.sparkContext._jvm.java.util.regex.Pattern.compile("\0").split("\0".join(terms))
    counter = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", split)
    counter.setInputCol(tokens_col).setOutputCol("_term_counts")
    counted = counter.transform(tokenized)
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([r.idf for r in weighted]),
                               inputCol="_term_counts", outputCol=features_col)
    vectors = weigh.transform(counted).drop("_term_counts")
    return TfIdfFeatures(vocabulary=vocabulary, terms=terms, vectors=vectors)
