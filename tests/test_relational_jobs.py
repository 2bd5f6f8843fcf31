import pytest

from loomstat.plans import books, friends, territory, wine
from tests.oracle import check_query, duck

ORACLES = [
    (territory.count_per_region_from, territory.COUNT_PER_REGION_SQL, True),
    (territory.mean_population_per_region_from, territory.MEAN_POPULATION_PER_REGION_SQL, True),
    (territory.region_summary_from, territory.REGION_SUMMARY_SQL, True),
    (friends.mean_by_age_from, friends.MEAN_BY_AGE_SQL, True),
    (friends.age_summary_from, friends.AGE_SUMMARY_SQL, True),
    (books.word_counts_from, books.WORD_COUNTS_SQL, False),
    (books.word_total_from, books.WORD_TOTAL_SQL, False),
    (books.word_frequency_from, books.WORD_FREQUENCY_SQL, False),
    (books.top_words_from, books.TOP_WORDS_SQL, True),
    (books.top_words_per_book_from, books.TOP_WORDS_PER_BOOK_SQL, False),
    (wine.count_per_country_from, wine.COUNT_PER_COUNTRY_SQL, True),
    (wine.complete_rows_from, wine.COMPLETE_ROWS_SQL, False),
    (wine.points_by_variety_from, wine.POINTS_BY_VARIETY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", ORACLES, ids=[f[0].__name__ for f in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, ordered, scale):
    check_query(spark, fn, sql, f"{data_root}/{scale}", ordered=ordered)


def test_mean_by_age_reports_rejected(spark, odd_dir):
    profiles = spark.read.parquet(f"{odd_dir}/friend_profiles.parquet")
    out, rejected = friends.mean_by_age(profiles)
    out.collect()
    want = duck(odd_dir).execute(
        "SELECT count(*) FROM friend_profiles WHERE age IS NULL OR num_friends IS NULL").fetchone()[0]
    assert rejected.count == want


def test_truncated_mean_rounds_toward_zero(spark):
    rows = [(1, 3), (1, 4), (2, -3), (2, -4), (3, 2_000_000_000), (3, 2_000_000_000)]
    df = spark.createDataFrame(rows, "age int, num_friends int")
    out, _ = friends.mean_by_age(df)
    assert [tuple(r) for r in out.collect()] == [(1, 3), (2, -3), (3, 2_000_000_000)]


def test_region_labels_not_trimmed(spark):
    rows = [("a ", "WEST  ", 1.0), ("b ", "WEST ", 3.0), ("c ", "WEST  ", 5.0)]
    sheet = spark.createDataFrame(rows, "country string, region string, population double")
    got = {r.region: r.n for r in territory.count_per_region(sheet).collect()}
    assert got == {"WEST  ": 2, "WEST ": 1}
    means = {r.region: r.mean_population
             for r in territory.mean_population_per_region(sheet).collect()}
    assert means == {"WEST  ": 3.0, "WEST ": 3.0}


def test_words_are_ascii_runs(spark):
    lines = spark.createDataFrame([("Café don't a_1",), ("",), ("   ",), ("--\tTHE the",)], "value string")
    got = {r.word: r.n for r in books.book_word_counts(lines).collect()}
    assert got == {"caf": 1, "don": 1, "t": 1, "a_1": 1, "the": 2}
    assert books.book_word_total(lines).first().total == 6


def test_word_total_without_words(spark):
    lines = spark.createDataFrame([("",), ("!!",)], "value string")
    assert books.book_word_total(lines).first().total == 0
    assert books.top_words(lines).count() == 0


def test_us_sample_is_sql_limit(spark, sf_dir):
    reviews = spark.read.parquet(f"{sf_dir}/wine_reviews.parquet")
    got = wine.us_sample(spark, reviews).collect()
    assert len(got) == 5
    assert all(r.country == "US" for r in got)
    assert len({r.id for r in got}) == 5


def test_count_per_country_both_orders(spark, odd_dir):
    reviews = spark.read.parquet(f"{odd_dir}/wine_reviews.parquet")
    asc, desc = wine.count_per_country(reviews)
    a = [r.country for r in asc.collect()]
    d = [r.country for r in desc.collect()]
    assert d == list(reversed(a))
    if None in a:
        assert a[0] is None and d[-1] is None


def test_price_quantiles_within_rank_error(spark, sf_dir):
    reviews = spark.read.parquet(f"{sf_dir}/wine_reviews.parquet")
    got = wine.price_quantiles_by_country(reviews).collect()
    prices = {}
    for r in reviews.where("price is not null").select("country", "price").collect():
        prices.setdefault(r.country, []).append(r.price)
    import math
    for row in got:
        values = sorted(prices[row.country])
        n = len(values)
        assert row.n == n
        assert row.p25 <= row.p50 <= row.p75 <= row.p90
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - exact) <= 0.01 * n + 1 for rk in ranks)
