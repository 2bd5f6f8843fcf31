"""Friend counts by age over a table (or header-less CSV) of friend profiles.

The mean is an integer mean: a 64-bit sum divided by the count and truncated toward zero.
Rows missing an age or a friend count are rejected; their number is gathered while the
job runs (a Spark observation, no extra pass) and logged when read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.sources.delimited import Field, RejectedRows, reject_nulls, scan_positional
from loomstat.sources.tables import read_table

TABLE = "friend_profiles"
AGE_FIELD = 2
FRIENDS_FIELD = 3

log = logging.getLogger(__name__)

MEAN_BY_AGE_SQL = """
SELECT age, CAST(sum(CAST(num_friends AS BIGINT)) // count(*) AS INTEGER) AS mean_friends
FROM friend_profiles
WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age
ORDER BY age
"""

AGE_SUMMARY_SQL = """
SELECT age, count(*) AS n, CAST(sum(num_friends) AS BIGINT) AS total_friends,
       CAST(sum(CAST(num_friends AS BIGINT)) // count(*) AS INTEGER) AS mean_friends,
       min(num_friends) AS min_friends, max(num_friends) AS max_friends
FROM friend_profiles
WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age
ORDER BY age
"""


def _complete(profiles: DataFrame) -> tuple[DataFrame, RejectedRows]:
    return reject_nulls(profiles.select("age", "num_friends"), ["age", "num_friends"])


def mean_by_age(profiles: DataFrame) -> tuple[DataFrame, RejectedRows]:
    """Integer mean friend count per age, ordered by age, and the rejected-row counter."""
    kept, rejected = _complete(profiles)
    out = (kept.groupBy("age")
           .agg(F.sum(F.col("num_friends").cast("bigint")).alias("_total"),
                F.count(F.lit(1)).alias("_n"))
           .select("age", F.expr("cast(_total div _n as int)").alias("mean_friends"))
           .orderBy("age"))
    return out, rejected


def age_summary(profiles: DataFrame) -> tuple[DataFrame, RejectedRows]:
    """Per age: people, total, integer mean, smallest and largest friend count."""
    kept, rejected = _complete(profiles)
    out = (kept.groupBy("age")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.col("num_friends").cast("bigint")).alias("total_friends"),
                F.min("num_friends").alias("min_friends"),
                F.max("num_friends").alias("max_friends"))
           .select("age", "n", "total_friends",
                   F.expr("cast(total_friends div n as int)").alias("mean_friends"),
                   "min_friends", "max_friends")
           .orderBy("age"))
    return out, rejected


def scan_friend_lines(spark: SparkSession, path: str) -> tuple[DataFrame, RejectedRows]:
    """Parse header-less comma-separated lines (id, name, age, friends) by position.

    Lines whose age or friend field is empty or not an integer are rejected and counted.
    CRLF and LF endings are both accepted.
    """
    fields = [Field(AGE_FIELD, "age", "int"), Field(FRIENDS_FIELD, "num_friends", "int")]
    parsed = scan_positional(spark, path, fields, sep=",", strict=False)
    return reject_nulls(parsed, ["age", "num_friends"])


def report_rejected(rejected: RejectedRows, what: str) -> int:
    """Report (log, as a warning when any were rejected) and return the number of rejected
    rows."""
    n = rejected.count
    if n:
        log.warning("%s: %d rows rejected for a missing or non-integer age or friend count",
                    what, n)
    else:
        log.info("%s: no rows rejected", what)
    return n


def mean_by_age_from(spark: SparkSession, base_dir: str) -> DataFrame:
    result, rejected = mean_by_age(read_table(spark, base_dir, TABLE))
    report_rejected(rejected, TABLE)
    return result


def age_summary_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_summary(read_table(spark, base_dir, TABLE))[0]
