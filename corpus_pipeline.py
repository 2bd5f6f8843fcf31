"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns what the next
one works on; the last returns the packed pieces. ``run`` applies them to the ``documents`` table
of a folder and writes each result as a table first, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import decontamination, lines, packing, quality, simhash
from loomstat.llm.tokens import vocabulary_path
from loomstat.session import materialize
from loomstat.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the folder's ``labels``, rejects."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.accept_documents(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more sources share out of all texts but the first."""
    cleaned = lines.remove_shared_lines(spark, docs)
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return cleaned.withColumn("n_chars", size)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_first_of_groups(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_documents),
    ("shared_lines", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    result = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize(stage(spark, result, sf_dir), spark, f"pipeline-{name}")
    return result
