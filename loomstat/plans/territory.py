"""Region statistics over a territory statistics sheet.

The sheet is read by position, as the raw export has no reliable header: field 1 is the
region label and field 2 the population. Region labels are compared as raw strings;
padding and case are kept, so labels differing only in trailing spaces are separate groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.aggregate import group_count, group_mean
from loomstat.sources.delimited import Field, scan_positional
from loomstat.sources.tables import read_table

TABLE = "territory_stats"
REGION_FIELD = 1
POPULATION_FIELD = 2

COUNT_PER_REGION_SQL = """
SELECT region, count(*) AS n
FROM territory_stats
GROUP BY region
ORDER BY n DESC, region
"""

MEAN_POPULATION_PER_REGION_SQL = """
SELECT region, avg(population) AS mean_population
FROM territory_stats
GROUP BY region
ORDER BY region NULLS FIRST
"""

REGION_SUMMARY_SQL = """
SELECT region, count(*) AS n, sum(population) AS total_population,
       avg(population) AS mean_population
FROM territory_stats
GROUP BY region
ORDER BY n DESC, region
"""


def region_and_population(sheet: DataFrame, region_field: int = REGION_FIELD,
                          population_field: int = POPULATION_FIELD) -> DataFrame:
    """Take the region (string) and population (double) fields of a sheet by position."""
    cols = sheet.columns
    return sheet.select(sheet[cols[region_field]].alias("region"),
                        sheet[cols[population_field]].cast("double").alias("population"))


def count_per_region(sheet: DataFrame) -> DataFrame:
    """Territories per region, largest region first (ties by region)."""
    counts = group_count(region_and_population(sheet), "region")
    return counts.orderBy(F.col("n").desc(), F.col("region").asc())


def mean_population_per_region(sheet: DataFrame) -> DataFrame:
    """Arithmetic mean population per region label, ordered by region."""
    means = group_mean(region_and_population(sheet), "region", "population", "mean_population")
    return means.orderBy(F.col("region").asc_nulls_first())


def region_summary(sheet: DataFrame) -> DataFrame:
    """Count, total and mean population per region in one aggregation pass."""
    fields = region_and_population(sheet)
    return (fields.groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("population").alias("total_population"),
                 F.avg("population").alias("mean_population"))
            .orderBy(F.col("n").desc(), F.col("region").asc()))


def scan_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Parse header-less tab-separated sheet lines into (region, population).

    Quotes and commas are ordinary characters. A line with fewer than three fields or a
    population that is not a number fails the job.
    """
    fields = [Field(REGION_FIELD, "region"), Field(POPULATION_FIELD, "population", "double")]
    return scan_positional(spark, path, fields, sep="\t", strict=True)


def count_per_region_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_per_region(read_table(spark, base_dir, TABLE))


def mean_population_per_region_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_population_per_region(read_table(spark, base_dir, TABLE))


def region_summary_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_summary(read_table(spark, base_dir, TABLE))


INDICATORS = ["pop_density", "coastline", "net_migration", "infant_mortality", "gdp_per_capita", "literacy_pct",
              "phones_per_1000", "arable_pct", "crops_pct", "other_pct", "birthrate", "deathrate", "agriculture",
              "industry", "service"]

REGION_INDICATORS_SQL = f"""
WITH texts AS (SELECT region, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in INDICATORS if c != "gdp_per_capita")}
               FROM territory_stats),
known AS (SELECT region, indicator, CAST(replace(value, ',', '.') AS DOUBLE) AS value
          FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE region) INTO NAME indicator VALUE value)
          WHERE regexp_full_match(value, '-?[0-9]+(,[0-9]+)?')
          UNION ALL SELECT region, 'gdp_per_capita', gdp_per_capita FROM territory_stats
          WHERE gdp_per_capita IS NOT NULL)
SELECT region, indicator, count(*) AS n, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM known GROUP BY region, indicator
"""


def decimal_comma(text: Column) -> Column:
    """The number that a text such as '48,0' states; null for any other text."""
    return F.when(text.rlike(r"^-?[0-9]+(,[0-9]+)?\z"), F.replace(text, F.lit(","), F.lit(".")).cast("double"))


def region_indicators(sheet: DataFrame) -> DataFrame:
    """Per region and indicator: territories with a known value, and its mean, least and largest."""
    kinds = dict(sheet.dtypes)
    values = [(decimal_comma(F.col(c)) if kinds[c] == "string" else F.col(c).cast("double")).alias(c)
              for c in INDICATORS]
    known = (sheet.select("region", *values).unpivot("region", INDICATORS, "indicator", "value")
             .where(F.col("value").isNotNull()))
    return known.groupBy("region", "indicator").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def region_indicators_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_indicators(read_table(spark, base_dir, TABLE))
