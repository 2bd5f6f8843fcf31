"""Removal of lines that many sites repeat: menus, notices, slogans.

For each distinct line a HyperLogLog sketch estimates on how many sites it occurs. Sketches of
different tasks merge, so a line on a third of all pages costs one small row per task. Lines
whose estimate lies near the threshold are counted exactly. Lines on enough sites are then
removed everywhere but at their first occurrence, so no text vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import materialize
from loomstat.sources.tables import read_table

MIN_SITES = 10
SKETCH_BITS = 10
NEAR_THRESHOLD = 0.15
"""Estimates this close to the threshold are replaced by exact counts; over four standard errors."""

DOCUMENTS_WITHOUT_SHARED_LINES_SQL = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos FROM split),
shared AS (SELECT trim(line) AS line FROM lines WHERE trim(line) <> ''
           GROUP BY 1 HAVING count(DISTINCT source) >= 10),
marked AS (SELECT l.*, s.line IS NOT NULL AND row_number() OVER (
               PARTITION BY trim(l.line) ORDER BY l.doc_id, l.pos) > 1 AS dropped
           FROM lines l LEFT JOIN shared s ON trim(l.line) = s.line),
cleaned AS (SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '') AS text,
                   count(*) FILTER (dropped) AS lines_removed
            FROM marked GROUP BY doc_id)
SELECT d.doc_id, c.text, coalesce(c.lines_removed, 0) AS lines_removed
FROM documents d LEFT JOIN cleaned c USING (doc_id)
"""


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per line that is not blank: where it stands and two hashes that name its text."""
    text = F.col(text_col).cast("string")
    line = F.trim("line")
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.col(site_col).cast("string").alias("site"), F.posexplode(F.split(text, "\n")))
            .withColumnRenamed("col", "line").where(line != "")
            .select("id", "text_hash", "pos", "site", F.xxhash64(line).alias("h1"), F.hash(line).alias("h2")))


def shared_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Lines found on at least ``min_sites`` sites: their hashes and first occurrence."""
    lines = _lines(docs, id_col, text_col, site_col)
    spread = materialize(
        lines.groupBy("h1", "h2")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
             F.min(F.struct("id", "text_hash", "pos")).alias("first"))
        .where(F.col("sites") >= min_sites * (1 - NEAR_THRESHOLD)), spark, "line-spread")
    near = F.col("sites") <= min_sites * (1 + NEAR_THRESHOLD)
    exact = (lines.join(spread.where(near).select("h1", "h2"), ["h1", "h2"])
             .groupBy("h1", "h2").agg(F.countDistinct("site").alias("exact"))
             .where(F.col("exact") >= min_sites).select("h1", "h2"))
    return (spread.where(~near).select("h1", "h2", "first")
            .union(spread.join(exact, ["h1", "h2"]).select("h1", "h2", "first")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source",
                        min_sites: int = MIN_SITES, removed_col: str | None = None) -> DataFrame:
    """``docs`` with shared lines taken out of ``text_col``, all other columns unchanged.

    Lines are compared without the spaces around them; blank lines always stay. The first
    occurrence, by id and line number, of each shared line stays too. Null texts stay null,
    and a text may become empty, but no row is dropped. A null site counts for no line. Rows
    with equal id and text are treated alike, and rows without an id keep their text.
    ``removed_col`` adds the number of removed lines.
    """
    shared = materialize(shared_lines(spark, docs, id_col, text_col, site_col, min_sites), spark,
                         "shared-lines")
    here = F.struct("id", "text_hash", "pos")
    dropped = (_lines(docs, id_col, text_col, site_col).join(shared, ["h1", "h2"])
               .where(here != F.col("first"))
               .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("pos")).alias("dropped")))
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    joined = rows.join(dropped, ["id", "text_hash"], "left")
    old = F.col("row")[text_col]
    new = F.when(F.col("dropped").isNull(), old).otherwise(_without(old, F.col("dropped")))
    columns = [new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias(removed_col))
    return joined.select(*columns)


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted positions ``dropped``.

    The stretches between dropped lines are sliced out, so the work grows with the number of
    lines. Wrapping the split text in an array binds it once for all slices.
    """
    lines = F.split(text, "\n")
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))

    def stretches(parts: Column) -> Column:
        at = parts["bounds"]
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(at) - 2), lambda k: F.slice(
            parts["lines"], at[k] + 2, at[k + 1] - at[k] - 1)))

    kept = F.transform(F.array(F.struct(lines.alias("lines"), bounds.alias("bounds"))), stretches)
    return F.array_join(kept[0], "\n")


def documents_without_shared_lines_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without the lines that ten or more sources share."""
    cleaned = remove_shared_lines(spark, read_table(spark, base_dir, "documents"),
                                  removed_col="lines_removed")
    return cleaned.select("doc_id", "text", "lines_removed")
