"""Hashtag and location analytics over a feed of posts, as batch jobs.

Tags are raw tokens: the text is split on single spaces and pieces starting with '#' are
kept as written (case-sensitive, punctuation and embedded line breaks attached). Window
jobs use the post's event time (``created_at``); every delivered row counts, repeats
included, as it would in the streaming reports (``loomstat.streaming.trending``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.geo import PHILIPPINES_BOX, BoundingBox, in_box, location_label
from loomstat.functions.text import flatten_whitespace, hashtags, split_on_space
from loomstat.models.centrality import centrality
from loomstat.operators.nearby import count_nearby
from loomstat.operators.rank import top_k
from loomstat.operators.windows import (window_distinct_keys, window_distinct_keys_approx,
                                        window_key_counts, window_top_k)
from loomstat.session import materialize
from loomstat.sources.tables import read_table

TABLE = "posts"
TIME_COL = "created_at"
# The two trending reports: (window length, slide, label in seconds).
LONG_WINDOW = ("60 seconds", "10 seconds", 60)
SHORT_WINDOW = ("10 seconds", "2 seconds", 10)
TOP_K = 20
NEARBY_KM = 25.0
# Accuracy of the approximate top list: counts err by at most T / this.
HEAVY_HITTER_COUNTERS = 2000

POST_TEXT_COLUMNS = ["post_id", "received_at", "lat", "lon", "place_name", "place_lat",
                     "place_lon"]

_TAGS_CTE = """
WITH tags AS (
  SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tag FROM {source}
), t AS (SELECT * FROM tags WHERE starts_with(tag, '#'))
"""


def window_counts_sql(size: int, slide: int, source: str = "posts") -> str:
    """DuckDB SQL for tag counts per sliding window over the table or view ``source``."""
    per = size // slide
    return _TAGS_CTE.format(source=source) + f"""
, w AS (
  SELECT tag, make_timestamp(CAST((floor(epoch_us(created_at) / {slide * 1_000_000}) - k) * {slide * 1_000_000} AS BIGINT)) AS window_start
  FROM t, range(0, {per}) r(k)
)
SELECT window_start, window_start + INTERVAL {size} SECOND AS window_end, tag, count(*) AS n
FROM w GROUP BY ALL
"""


WINDOW_COUNTS_60S_SQL = window_counts_sql(60, 10)
WINDOW_COUNTS_10S_SQL = window_counts_sql(10, 2)

WINDOW_DISTINCT_SQL = f"""
WITH a AS ({window_counts_sql(60, 10)}), b AS ({window_counts_sql(10, 2)})
SELECT 60 AS window_seconds, window_start, window_end, count(*) AS n_keys FROM a GROUP BY ALL
UNION ALL
SELECT 10, window_start, window_end, count(*) FROM b GROUP BY ALL
"""

WINDOW_TOP20_SQL = f"""
WITH c AS ({window_counts_sql(10, 2)}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag DESC) AS rk FROM c)
SELECT window_start, window_end, tag, n FROM r WHERE rk <= 20
"""

HASHTAG_TOTALS_SQL = _TAGS_CTE.format(source="posts") + """
SELECT tag, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM t GROUP BY tag
"""

POST_HASHTAGS_SQL = """
WITH u AS (SELECT DISTINCT post_id, text FROM posts),
p AS (SELECT post_id, unnest(string_split(text, ' ')) AS tag,
             unnest(range(1, len(string_split(text, ' ')) + 1)) AS position FROM u)
SELECT post_id, CAST(position AS INTEGER) AS position, tag FROM p WHERE starts_with(tag, '#')
"""

TEXT_FLATTENED_SQL = """
SELECT DISTINCT post_id, translate(text, chr(10) || chr(13) || chr(9), '   ') AS text FROM posts
"""

LOCATION_LABEL_SQL = """
SELECT DISTINCT post_id,
       coalesce('(' || CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) || ')', place_name,
                '(no location)') AS location
FROM posts
"""

POSTS_PER_USER_WINDOW_SQL = """
WITH w AS (
  SELECT user_handle,
         make_timestamp(CAST((floor(epoch_us(created_at) / 10000000) - k) * 10000000 AS BIGINT))
           AS window_start
  FROM posts, range(0, 6) r(k)
), c AS (SELECT window_start, user_handle, count(*) AS n FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, user_handle, n,
       n / sum(n) OVER (PARTITION BY window_start) AS share
FROM c
"""

POSTS_IN_BOX_SQL = f"""
SELECT post_id, received_at, lat, lon, place_name, place_lat, place_lon FROM posts
WHERE (lat IS NOT NULL AND lon IS NOT NULL
       AND lon BETWEEN {PHILIPPINES_BOX.west} AND {PHILIPPINES_BOX.east}
       AND lat BETWEEN {PHILIPPINES_BOX.south} AND {PHILIPPINES_BOX.north})
   OR ((lat IS NULL OR lon IS NULL)
       AND place_lon BETWEEN {PHILIPPINES_BOX.west} AND {PHILIPPINES_BOX.east}
       AND place_lat BETWEEN {PHILIPPINES_BOX.south} AND {PHILIPPINES_BOX.north})
"""


def tag_occurrences(posts: DataFrame, keep: tuple[str, ...] = (TIME_COL,),
                    text_col: str = "text") -> DataFrame:
    """One row per raw hashtag occurrence (column ``tag``) with the ``keep`` columns."""
    return posts.select(*keep, F.explode(hashtags(text_col)).alias("tag"))


def unique_posts(posts: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows over ``cols`` (which include post_id): a post delivered twice, with the
    same id and content, is listed once. Only the projected columns are shuffled."""
    return posts.select(*cols).distinct()


def post_hashtags(posts: DataFrame) -> DataFrame:
    """post_id, 1-based position of the piece among the space-separated pieces, raw tag."""
    u = unique_posts(posts, ["post_id", "text"])
    pieces = u.select("post_id", F.posexplode(split_on_space("text")).alias("pos", "tag"))
    return (pieces.where(F.col("tag").startswith("#"))
            .select("post_id", (F.col("pos") + 1).cast("int").alias("position"), "tag"))


def post_text_flattened(posts: DataFrame) -> DataFrame:
    """post_id, text with each newline, carriage return and tab replaced by one space."""
    u = unique_posts(posts, ["post_id", "text"])
    return u.select("post_id", flatten_whitespace("text").alias("text"))


def post_location_label(posts: DataFrame) -> DataFrame:
    """post_id, ``(lat,lon)`` or the place name or ``(no location)``."""
    u = unique_posts(posts, ["post_id", "lat", "lon", "place_name"])
    return u.select("post_id", location_label().alias("location"))


def posts_in_box(posts: DataFrame, box: BoundingBox = PHILIPPINES_BOX) -> DataFrame:
    """Every row located in ``box`` by its own point, or else by its place's point."""
    return posts.where(in_box(box)).select(*POST_TEXT_COLUMNS)


def hashtag_window_counts(posts: DataFrame, size: str, slide: str) -> DataFrame:
    """window_start, window_end, tag, n over sliding windows of ``created_at``."""
    return window_key_counts(tag_occurrences(posts), TIME_COL, "tag", size, slide)


def hashtag_window_top(posts: DataFrame, size: str = SHORT_WINDOW[0],
                       slide: str = SHORT_WINDOW[1], k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tags of each window."""
    return window_top_k(hashtag_window_counts(posts, size, slide), "tag", k)


def hashtag_window_distinct(posts: DataFrame) -> DataFrame:
    """window_seconds, window_start, window_end, n_keys for both report window sizes."""
    tags = tag_occurrences(posts)
    parts = []
    for size, slide, seconds in (LONG_WINDOW, SHORT_WINDOW):
        counts = window_key_counts(tags, TIME_COL, "tag", size, slide)
        parts.append(window_distinct_keys(counts)
                     .select(F.lit(seconds).alias("window_seconds"), "window_start",
                             "window_end", "n_keys"))
    return parts[0].unionByName(parts[1])


def hashtag_window_distinct_approx(posts: DataFrame, size: str = LONG_WINDOW[0],
                                   slide: str = LONG_WINDOW[1], rsd: float = 0.02) -> DataFrame:
    """Approximate distinct tags per window, without holding each window's tag set."""
    return window_distinct_keys_approx(tag_occurrences(posts), TIME_COL, "tag", size, slide, rsd)


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Per raw tag: occurrences over every row read, and distinct posts using it.

    Counted as (tag, post) pairs first, so both totals come from one partial aggregation
    and a tag in a third of all posts is still combined per task before each shuffle.
    """
    per_post = (tag_occurrences(posts, keep=("post_id",))
                .groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("n")))
    return per_post.groupBy("tag").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_posts"))


def hashtag_top(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tags of the whole feed with their counts.

    Counts are combined per task before one shuffle keyed by tag; the result is exact,
    which is within any error an approximate summary would be allowed.
    """
    counts = tag_occurrences(posts, keep=()).groupBy("tag").agg(F.count(F.lit(1)).alias("n_approx"))
    return top_k(counts, "n_approx", k, tie_break="tag")


def posts_per_user_window(posts: DataFrame, size: str = LONG_WINDOW[0],
                          slide: str = LONG_WINDOW[1]) -> DataFrame:
    """Posts per account in each sliding window and the account's share of the window's
    posts, to spot single accounts that dominate a trending window. Every delivered row
    counts. Columns: window_start, window_end, user_handle, n, share.

    Counts combine per task before the shuffle, so an account writing a tenth of all posts
    is no hot spot; window totals are one more small aggregation joined back.
    """
    counts = window_key_counts(posts.select(TIME_COL, "user_handle"), TIME_COL, "user_handle",
                               size, slide)
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "window_start")
            .select("window_start", "window_end", "user_handle", "n",
                    (F.col("n") / F.col("_total")).alias("share")))


def hashtag_top_approx(posts: DataFrame, k: int = TOP_K,
                       counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Approximate ``k`` most frequent tags of the whole feed with approximate counts.

    Every task sums its tags up in a sketch of fixed size and only the sketches are merged,
    so memory and shuffle don't grow with the number of distinct tags. Counts are wrong by at
    most T / counters (T the number of tag occurrences).
    """
    # The sketch errs by up to 3.5 / (its slots, three quarters of which it may fill).
    top = F.expr(f"approx_top_k(tag, {int(k)}, {4 * int(counters)})")
    return (tag_occurrences(posts, keep=()).agg(top.alias("top"))
            .select(F.inline("top")).select(F.col("item").alias("tag"), F.col("count").alias("n_approx")))


HASHTAG_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT post_id, text FROM posts),
t AS (SELECT row_number() OVER () AS post, list_distinct(list_filter(string_split(text, ' '),
             lambda x: starts_with(x, '#'))) AS tags FROM p),
u AS (SELECT post, unnest(tags) AS tag FROM t),
c AS (SELECT tag, count(*) AS n FROM u GROUP BY tag),
b AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_posts
      FROM u x JOIN u y ON x.post = y.post AND x.tag < y.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_posts, n_posts / (a.n + d.n - n_posts) AS jaccard
FROM b JOIN c a ON a.tag = tag_a JOIN c d ON d.tag = tag_b
"""


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Tags used together: posts holding both, and their share of the posts holding either.

    Repeated deliveries of a post count once, as does a tag repeated within a post. Pairs are
    formed inside each post and counted per task before the shuffle.
    """
    tags = (posts.select("post_id", "text").distinct()
            .select(F.array_sort(F.array_distinct(hashtags("text"))).alias("tags")))
    single = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (tags.select("tags", F.posexplode("tags").alias("place", "tag_a"))
             .select("tag_a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts")))
    first, second = (single.select(F.col("tag").alias(f"tag_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    either = F.col("n_a") + F.col("n_b") - F.col("n_posts")
    return (pairs.join(first, "tag_a").join(second, "tag_b")
            .select("tag_a", "tag_b", "n_posts", (F.col("n_posts") / either).alias("jaccard")))


def hashtag_pairs_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_pairs(_posts(spark, base_dir))


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def post_hashtags_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_hashtags(_posts(spark, base_dir))


def post_text_flattened_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_text_flattened(_posts(spark, base_dir))


def post_location_label_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_location_label(_posts(spark, base_dir))


def posts_in_box_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_in_box(_posts(spark, base_dir))


def hashtag_window_counts_60s_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_window_counts(_posts(spark, base_dir), *LONG_WINDOW[:2])


def hashtag_window_counts_10s_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_window_counts(_posts(spark, base_dir), *SHORT_WINDOW[:2])


def hashtag_window_top20_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_window_top(_posts(spark, base_dir))


def hashtag_window_distinct_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_window_distinct(_posts(spark, base_dir))


def hashtag_window_distinct_approx_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_window_distinct_approx(_posts(spark, base_dir))


def hashtag_totals_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_totals(_posts(spark, base_dir))


def posts_per_user_window_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_user_window(_posts(spark, base_dir))


def hashtag_top_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_top(_posts(spark, base_dir))


def hashtag_top_approx_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_top_approx(_posts(spark, base_dir))


def hashtag_centrality(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Tags scored by the importance of the tags they are used with: tag, n_partners, score.
    Scores sum to 1; tags never used together with another are left out."""
    pairs = hashtag_pairs(posts).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), F.col("n_posts").alias("weight"))
    return centrality(spark, pairs).withColumnRenamed("node", "tag")


def hashtag_centrality_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_centrality(spark, _posts(spark, base_dir))


def post_density(spark: SparkSession, posts: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Every post that has a point of its own, with the number of other such posts within ``km``:
    post_id, lat, lon, n_near. Repeated deliveries of a post count once."""
    located = (posts.drop("received_at").distinct().select("post_id", "lat", "lon")
               .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))
    located = materialize(located, spark, "located")
    near = count_nearby(spark, located.groupBy("lat", "lon").agg(F.count("*").alias("n")), km)
    return located.join(near.hint("merge"), ["lat", "lon"]).select("post_id", "lat", "lon", (F.col("n_near") - 1).alias("n_near"))


def post_density_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_density(spark, _posts(spark, base_dir))
