"""Exploration of a wine review export: samples, counts and price statistics.

The clustering of review descriptions lives in ``loomstat.plans.wine_clusters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators.aggregate import filter_not_null, group_count
from loomstat.operators.sql import sql_over_views
from loomstat.session import materialize, scratch_path
from loomstat.sources.delimited import scan_csv_with_schema
from loomstat.sources.tables import read_table

TABLE = "wine_reviews"

# The thirteen columns of the review export, bound by position when reading CSV.
WINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("designation", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("province", T.StringType()),
    T.StructField("region_1", T.StringType()),
    T.StructField("region_2", T.StringType()),
    T.StructField("taster_twitter_handle", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("winery", T.StringType()),
])
WINE_COLUMNS = [f.name for f in WINE_SCHEMA.fields]
REQUIRED_FOR_CLUSTERING = ("id", "country", "description")

# The sample query run against the registered view.
US_SAMPLE_QUERY = "SELECT * FROM {view} WHERE country = :country LIMIT :n"

COUNT_PER_COUNTRY_SQL = """
SELECT country, count(*) AS n FROM wine_reviews GROUP BY country ORDER BY country NULLS FIRST
"""

COMPLETE_ROWS_SQL = """
SELECT * FROM wine_reviews
WHERE id IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL
"""

POINTS_BY_VARIETY_SQL = """
SELECT variety, count(*) AS n, avg(points) AS mean_points, avg(price) AS mean_price
FROM wine_reviews GROUP BY variety
"""


def scan_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the review export: CSV with a header, quoted multi-line fields and doubled
    quotes inside quoted fields, columns bound by position to the thirteen-column schema.
    Gzip-compressed files are decompressed transparently."""
    return scan_csv_with_schema(spark, path, WINE_SCHEMA, header=True, multi_line=True, escape='"')


def us_sample(spark: SparkSession, reviews: DataFrame, n: int = 5, country: str = "US",
              view: str = "wine_reviews") -> DataFrame:
    """Up to ``n`` reviews from ``country``, selected by SQL over a registered temporary view.

    The limit has no order: Spark stops scanning once ``n`` rows are found.
    """
    return sql_over_views(spark, {view: reviews}, US_SAMPLE_QUERY.format(view=view),
                          {"country": country, "n": n})


def count_per_country(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reviews per country (null is a group), ordered ascending and again descending."""
    return in_country_order(group_count(reviews, "country"))


def in_country_order(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per country ordered ascending with null first, and descending with null last."""
    ascending = counts.orderBy(F.col("country").asc_nulls_first())
    descending = counts.orderBy(F.col("country").desc_nulls_last())
    return ascending, descending


def complete_rows(reviews: DataFrame, required=REQUIRED_FOR_CLUSTERING) -> DataFrame:
    """Reviews whose id, country and description are all present; columns unchanged."""
    return filter_not_null(reviews, list(required))


def points_by_variety(reviews: DataFrame) -> DataFrame:
    """Per variety (null a group): reviews, mean points, mean of non-null prices."""
    return (reviews.groupBy("variety")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("points").alias("mean_points"),
                 F.avg("price").alias("mean_price")))


def price_quantiles_by_country(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th price percentiles per country.

    ``percentile_approx`` keeps a bounded quantile summary per country in each task (rank
    error about 1/accuracy of the group size), so a country holding most rows costs the
    same memory as a small one.
    """
    priced = reviews.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (priced.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", *[F.col("_q")[i].alias(name)
                                      for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def us_sample_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return us_sample(spark, read_table(spark, base_dir, TABLE))


def deliver_country_counts(spark: SparkSession, reviews: DataFrame, out_path: str) -> DataFrame:
    """Count once and write the result in both orders, as ``out_path/ascending`` and
    ``out_path/descending``. Returns the ascending one."""
    counts = materialize(group_count(reviews, "country"), spark, "country_counts")
    ascending, descending = in_country_order(counts)
    ascending.coalesce(1).write.parquet(f"{out_path}/ascending")
    descending.coalesce(1).write.parquet(f"{out_path}/descending")
    return ascending


def count_per_country_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliver_country_counts(spark, read_table(spark, base_dir, TABLE), scratch_path(spark, "country_counts"))


def complete_rows_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, base_dir, TABLE))


def points_by_variety_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_by_variety(read_table(spark, base_dir, TABLE))


def price_quantiles_by_country_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_quantiles_by_country(read_table(spark, base_dir, TABLE))


REVIEW_COLUMNS = ["country", "description", "designation", "points", "price", "province", "region_1", "region_2",
                  "taster_twitter_handle", "title", "variety", "winery"]

DISTINCT_REVIEWS_SQL = f"""
SELECT min(id) AS id, {", ".join(REVIEW_COLUMNS)}, count(*) AS n_copies
FROM wine_reviews GROUP BY {", ".join(REVIEW_COLUMNS)}
"""


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review that the export repeats under several ids: the smallest id and the
    number of copies. Copies agree in every other column, nulls included."""
    return (reviews.groupBy(*REVIEW_COLUMNS).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
            .select("id", *REVIEW_COLUMNS, "n_copies"))


def distinct_reviews_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_reviews(read_table(spark, base_dir, TABLE))
