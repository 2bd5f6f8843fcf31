"""Jobs with a fixed result, compared with SQL over the same tables."""

import pytest

from loomstat.plans import books, posts, reviews, territory, wine
from loomstat.sources.partitioned import partition_folder, scan_partition
from tests.oracle import check_query


@pytest.mark.parametrize("query,sql", [
    (territory.region_indicators_from, territory.REGION_INDICATORS_SQL),
    (posts.hashtag_pairs_from, posts.HASHTAG_PAIRS_SQL),
    (reviews.monthly_trend_from, reviews.MONTHLY_TREND_SQL),
    (books.concordance_from, books.CONCORDANCE_SQL),
    (wine.distinct_reviews_from, wine.DISTINCT_REVIEWS_SQL),
])
def test_matches_sql(spark, odd_dir, query, sql):
    assert check_query(spark, query, sql, odd_dir)


def test_partition_values_with_special_characters(spark, tmp_path):
    values = ["Toys/Games", "50% off", "a=b", "plain words", "q?"]
    base = str(tmp_path / "by_value")
    spark.createDataFrame([(v, n) for n, v in enumerate(values)], "kind string, n int").write.partitionBy("kind").parquet(base)
    for n, value in enumerate(values):
        assert scan_partition(spark, base, "kind", value).first().asDict() == {"n": n, "kind": value}
    assert partition_folder("x/", "k", "plain words") == "x/k=plain words"
