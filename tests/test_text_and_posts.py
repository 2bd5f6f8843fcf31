import pytest
from pyspark.sql import functions as F

from loomstat.functions.text import STOP_WORDS_ENGLISH, review_tokens, hashtags, flatten_whitespace
from loomstat.functions.geo import location_label
from loomstat.plans import posts, reviews
from tests.oracle import check_query

ORACLES = [
    (reviews.review_tokens_from, reviews.REVIEW_TOKENS_SQL),
    (posts.post_location_label_from, posts.LOCATION_LABEL_SQL),
    (reviews.review_token_counts_from, reviews.TOKEN_COUNTS_SQL),
    (reviews.review_vocabulary_from, reviews.VOCABULARY_SQL),
    (reviews.review_term_counts_from, reviews.TERM_COUNTS_SQL),
    (reviews.review_term_idf_from, reviews.TERM_IDF_SQL),
    (reviews.review_tfidf_from, reviews.TFIDF_SQL),
    (reviews.top_bigrams_from, reviews.TOP_BIGRAMS_SQL),
    (reviews.top_words_per_category_from, reviews.TOP_WORDS_PER_CATEGORY_SQL),
    (reviews.top_products_from, reviews.TOP_PRODUCTS_SQL),
    (reviews.rating_by_category_from, reviews.RATING_BY_CATEGORY_SQL),
    (posts.post_hashtags_from, posts.POST_HASHTAGS_SQL),
    (posts.post_text_flattened_from, posts.TEXT_FLATTENED_SQL),
    (posts.posts_in_box_from, posts.POSTS_IN_BOX_SQL),
    (posts.hashtag_window_counts_60s_from, posts.WINDOW_COUNTS_60S_SQL),
    (posts.hashtag_window_counts_10s_from, posts.WINDOW_COUNTS_10S_SQL),
    (posts.hashtag_window_top20_from, posts.WINDOW_TOP20_SQL),
    (posts.hashtag_window_distinct_from, posts.WINDOW_DISTINCT_SQL),
    (posts.hashtag_totals_from, posts.HASHTAG_TOTALS_SQL),
    (posts.posts_per_user_window_from, posts.POSTS_PER_USER_WINDOW_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f[0].__name__ for f in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, scale):
    check_query(spark, fn, sql, f"{data_root}/{scale}")


def test_stop_words_are_sparks_default():
    from pyspark.ml.feature import StopWordsRemover
    assert list(STOP_WORDS_ENGLISH) == StopWordsRemover.loadDefaultStopWords("english")


def test_review_tokens_words_then_bigrams(spark):
    df = spark.createDataFrame([("Great sound, GREAT sound!",), ("the and of",), ("",), ("Solo",),
                                ("Café don't stop",)], "t string")
    got = [r.tokens for r in df.select(review_tokens("t").alias("tokens")).collect()]
    assert got == [["great", "sound", "great", "sound", "great sound", "sound great", "great sound"],
                   [], [], ["solo"], ["caf", "stop", "caf stop"]]


def test_hashtags_are_raw_pieces(spark):
    # made-up post text with tabs, line breaks and odd tags
    text = "#A, x\n#b #c\n#d # #a  #e!"
    df = spark.createDataFrame([(text,)], "text string")
    raw = df.select(hashtags("text").alias("t")).first().t
    assert raw == ["#A,", "#c\n#d", "#", "#a", "#e!"]
    flat = df.select(hashtags(flatten_whitespace("text")).alias("t")).first().t
    assert flat == ["#A,", "#b", "#c", "#d", "#", "#a", "#e!"]


def test_location_label(spark):
    df = spark.createDataFrame(
        [(14.5, 121.0, "Manila"), (None, 121.0, "Cebu"), (None, None, None), (-3.25, 7.0, None)],
        "lat double, lon double, place_name string")
    got = [r.l for r in df.select(location_label().alias("l")).collect()]
    assert got == ["(14.5,121.0)", "Cebu", "(no location)", "(-3.25,7.0)"]


def test_location_label_shortest_repr(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/posts.parquet").where("lat is not null and lon is not null")
    for r in df.select("lat", "lon", location_label().alias("l")).collect():
        assert r.l == f"({r.lat!r},{r.lon!r})"


def test_box_edges_inclusive(spark):
    box = posts.PHILIPPINES_BOX
    rows = [(1, box.south, box.west, None, None), (2, box.north, box.east, None, None),
            (3, box.north + 1e-9, box.east, 10.0, 120.0), (4, None, None, 10.0, 120.0),
            (5, None, 120.0, 10.0, 120.0), (6, None, None, None, 120.0)]
    df = spark.createDataFrame(rows, "post_id long, lat double, lon double, place_lat double, place_lon double")
    df = (df.withColumn("received_at", F.current_timestamp())
            .withColumn("place_name", F.lit(None).cast("string")))
    got = sorted(r.post_id for r in posts.posts_in_box(df).collect())
    assert got == [1, 2, 4, 5]


def test_approx_distinct_within_ten_percent(spark, sf_dir):
    p = spark.read.parquet(f"{sf_dir}/posts.parquet")
    exact = {r.window_start: r.n_keys for r in posts.hashtag_window_distinct(p)
             .where("window_seconds = 60").collect()}
    approx = {r.window_start: r.n_keys_approx for r in posts.hashtag_window_distinct_approx(p).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v


def test_top_tags_match_exact_counts(spark, sf_dir):
    p = spark.read.parquet(f"{sf_dir}/posts.parquet")
    totals = {r.tag: r.n for r in posts.hashtag_totals(p).collect()}
    top = posts.hashtag_top(p).collect()
    assert len(top) == 20
    twentieth = sorted(totals.values(), reverse=True)[19]
    for r in top:
        assert r.n_approx == totals[r.tag] and totals[r.tag] >= twentieth


def test_approx_top_tags_within_error(spark, sf_dir):
    p = spark.read.parquet(f"{sf_dir}/posts.parquet").repartition(6)
    totals = {r.tag: r.n for r in posts.hashtag_totals(p).collect()}
    t = sum(totals.values())
    twentieth = sorted(totals.values(), reverse=True)[19]
    # few counters per task, so the summaries really drop tags
    top = posts.hashtag_top_approx(p, counters=50).collect()
    assert len(top) == 20
    for r in top:
        assert abs(r.n_approx - totals[r.tag]) <= t / 50
        assert totals[r.tag] >= twentieth - 0.002 * t
    listed = {r.tag for r in top}
    assert all(tag in listed for tag, n in totals.items() if n > twentieth + 0.002 * t)
    exact = posts.hashtag_top_approx(p).collect()
    assert all(r.n_approx == totals[r.tag] for r in exact) or all(
        abs(r.n_approx - totals[r.tag]) <= 0.001 * t for r in exact)


def test_approx_top_tags_with_empty_partitions(spark, sf_dir):
    p = spark.read.parquet(f"{sf_dir}/posts.parquet")
    # one non-empty partition among several empty ones
    spread = p.repartition(1).union(p.limit(0).repartition(3))
    assert len(posts.hashtag_top_approx(spread).collect()) == 20
    empty = posts.hashtag_top_approx(p.limit(0))
    assert empty.collect() == []
