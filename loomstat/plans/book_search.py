"""Search of book lines for phrases that are quoted from memory.

Lines are scored by BM25: words that few lines hold count most, repeats count ever less, and long
lines need more matches. Only occurrences of the phrases' own words leave the scan of the lines, and
only the best lines of each block of lines leave the scoring.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loomstat.functions.text import words
from loomstat.operators.partitioning import ensure_parallelism
from loomstat.operators.rank import top_k_per_group
from loomstat.session import materialize
from loomstat.sources.tables import read_table

TOP_K = 10
MIN_PHRASE_WORDS = 6
LINES_PER_BLOCK = 20_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def opening_lines(lines: DataFrame, min_words: int = MIN_PHRASE_WORDS) -> DataFrame:
    """Each book's first line of ``min_words`` or more words, as phrases: phrase_id, phrase."""
    long = lines.where(F.size(words("value")) >= min_words)
    first = long.groupBy("book_title").agg(F.min_by("line_id", F.struct("line_no", "line_id")).alias("line_id"))
    return lines.join(first.select("line_id"), "line_id").select(F.col("line_id").alias("phrase_id"), F.col("value").alias("phrase"))


def _best_of_block(values: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best lines of one block of lines for every phrase, ties to the smaller line_id.

    ``values`` has what each word adds to the score of a line.
    """
    lines, line = np.unique(values["line_id"].to_numpy(), return_inverse=True)
    value, holding = values["value"].to_numpy(), values.groupby("word").indices
    found = [pd.DataFrame({"phrase_id": [], "line_id": [], "score": []})]
    for phrase_id, words_asked in asked.sort_values("word").groupby("phrase_id")["word"]:
        rows = [holding[w] for w in words_asked if w in holding]
        if not rows:
            continue
        rows = np.concatenate(rows)
        scores = np.bincount(line[rows], value[rows], len(lines))
        least = np.partition(scores, -k)[-k] if k < len(lines) else 0
        near = np.flatnonzero((scores >= least) & (scores > 0))
        best = near[np.argsort(-scores[near], kind="stable")[:k]]
        found.append(pd.DataFrame({"phrase_id": phrase_id, "line_id": lines[best], "score": scores[best]}))
    return pd.concat(found[1:] or found)


def search_passages(spark: SparkSession, lines: DataFrame, phrases: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best lines for each phrase: phrase_id, line_id, book_title, line_no, score.

    Case and order of words don't matter. Phrases without words, or without any word that a line
    holds, find nothing. Ties go to the smaller line_id.
    """
    asked = materialize(phrases.select("phrase_id", F.explode(F.array_distinct(words("phrase"))).alias("word")), spark, "phrases")
    tokens = ensure_parallelism(lines.select("line_id", "value")).select("line_id", words("value").alias("words"))
    tokens = tokens.select("line_id", "words", F.size("words").alias("length")).where("length > 0")
    count, mean = tokens.agg(F.count("*"), F.avg("length")).first()
    blocks = max(count // LINES_PER_BLOCK + 1, spark.sparkContext.defaultParallelism)
    hits = (tokens.select("line_id", "length", F.explode("words").alias("word"))
            .join(asked.select("word").distinct(), "word", "left_semi")
            .groupBy("line_id", "length", "word").agg(F.count("*").alias("f")))
    hits = materialize(hits, spark, "hits")
    rarity = F.log1p((F.lit(count) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = hits.groupBy("word").agg(F.count("*").alias("df")).select("word", rarity.alias("weight"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean)
    share = F.col("f") * (SATURATION + 1) / (F.col("f") + SATURATION * length)
    block = F.pmod(F.xxhash64("line_id"), F.lit(blocks)).alias("block")
    values = hits.join(weights, "word").where("line_id is not null").select(
        block, "line_id", "word", (F.col("weight") * share).alias("value"))
    everywhere = asked.crossJoin(spark.range(blocks).select(F.col("id").alias("block")))
    schema = StructType([asked.schema["phrase_id"], lines.schema["line_id"], StructField("score", DoubleType())])
    scores = (values.groupBy("block").cogroup(everywhere.groupBy("block"))
              .applyInPandas(partial(_best_of_block, k=k), schema))
    best = top_k_per_group(scores, "phrase_id", "score", k, tie_break="line_id")
    return best.join(lines.select("line_id", "book_title", "line_no"), "line_id").select(
        "phrase_id", "line_id", "book_title", "line_no", "score")


def passage_search_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines most like the opening line of each book."""
    lines = read_table(spark, base_dir, "book_lines")
    return search_passages(spark, lines, opening_lines(lines))
