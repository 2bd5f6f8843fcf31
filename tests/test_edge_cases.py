import datetime

from pyspark.sql import functions as F

from loomstat.operators.features import build_vocabulary, term_statistics
from loomstat.operators.rank import top_k
from loomstat.plans import books, posts, reviews

UTC = datetime.timezone.utc


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, created_at timestamp, text string")


def test_window_boundary_starts_a_window(spark):
    t = datetime.datetime(2026, 3, 14, 8, 0, 10, tzinfo=UTC)
    df = _posts(spark, [(1, t, "#a"), (2, t - datetime.timedelta(microseconds=1), "#a")])
    rows = posts.hashtag_window_counts(df, "60 seconds", "10 seconds").collect()
    starts = {r.window_start.replace(tzinfo=None): r.n for r in rows}
    first = datetime.datetime(2026, 3, 14, 8, 0, 10)
    assert starts[first] == 1
    assert sum(r.n for r in rows) == 12


def test_window_counts_sum_to_six_and_five_times(spark, sf_dir):
    p = spark.read.parquet(f"{sf_dir}/posts.parquet")
    totals = {r.tag: r.n for r in posts.hashtag_totals(p).collect()}
    for (size, slide, seconds), factor in ((posts.LONG_WINDOW, 6), (posts.SHORT_WINDOW, 5)):
        sums = {r.tag: r.s for r in posts.hashtag_window_counts(p, size, slide)
                .groupBy("tag").agg(F.sum("n").alias("s")).collect()}
        assert sums == {k: v * factor for k, v in totals.items()}


def test_tags_are_case_sensitive_and_repeated(spark):
    t = datetime.datetime(2026, 3, 14, 8, 0, 0, tzinfo=UTC)
    df = _posts(spark, [(1, t, "#a #A #a"), (1, t, "#a #A #a"), (2, t, "no tags here")])
    got = {r.tag: (r.n, r.n_posts) for r in posts.hashtag_totals(df).collect()}
    assert got == {"#a": (4, 1), "#A": (2, 1)}
    listed = posts.post_hashtags(df).orderBy("position").collect()
    assert [(r.position, r.tag) for r in listed] == [(1, "#a"), (2, "#A"), (3, "#a")]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, n long")
    assert [r.word for r in top_k(df, "n", 3, tie_break="word").collect()] == ["c", "a", "b"]


def test_top_words_per_book_separate_totals(spark):
    lines = spark.createDataFrame([("A", "x x y"), ("A", "z"), ("B", "x")], "book_title string, value string")
    got = {(r.book_title, r.word): (r.n, r.frequency) for r in books.top_words_per_book(lines, k=2).collect()}
    assert got == {("A", "x"): (2, 0.5), ("A", "y"): (1, 0.25), ("B", "x"): (1, 1.0)}


def test_review_token_count_law(spark, sf_dir):
    r = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    counts = [row.n_tokens for row in reviews.review_token_counts(r).collect()]
    assert all(n == 0 or n % 2 == 1 for n in counts)


def test_vocabulary_laws(spark, sf_dir):
    r = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    vocab = reviews.review_vocabulary(spark, r).orderBy("term_index").collect()
    assert [v.term_index for v in vocab] == list(range(len(vocab)))
    assert all(v.df <= v.tf and v.df >= 2 for v in vocab)
    assert all(a.tf >= b.tf for a, b in zip(vocab, vocab[1:]))


def test_vocabulary_survives_repartition(spark, sf_dir):
    r = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    a = [tuple(v) for v in reviews.review_vocabulary(spark, r).orderBy("term_index").collect()]
    b = [tuple(v) for v in reviews.review_vocabulary(spark, r.repartition(5)).orderBy("term_index").collect()]
    assert a == b


def test_tfidf_long_form_matches_vectors(spark):
    from loomstat.operators.features import idf_table, term_counts_long, tfidf_long, tfidf_vectors
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a", "c"]), (3, ["b", "c", "c"]), (4, [])],
                                 "doc long, tokens array<string>")
    vocab = build_vocabulary(spark, term_statistics(docs))
    long = {(r.doc, r.term_index): r.weight
            for r in tfidf_long(term_counts_long(docs, vocab, "doc"), idf_table(vocab, 4), "doc").collect()}
    vectors = tfidf_vectors(spark, docs, vocab).vectors.collect()
    for row in vectors:
        v = row.features
        dense = {(row.doc, int(i)): float(x) for i, x in zip(v.indices, v.values)}
        assert dense == {k: w for k, w in long.items() if k[0] == row.doc}


def test_terms_are_counted_within_their_document(spark):
    from loomstat.operators.features import term_counts_long
    docs = spark.createDataFrame([(1, ["b", "a", "b", None, "x"]), (2, ["a"]), (3, []), (4, None)], "doc long, tokens array<string>")
    vocab = spark.createDataFrame([(0, "a"), (1, "b")], "term_index int, term string")
    counts = term_counts_long(docs, vocab, "doc")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 0, 1), (1, "b", 1, 2), (2, "a", 0, 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_larger_review_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(reviews, "DOCUMENTS_PER_TASK", 5)
    table = spark.range(0, 100, 1, 8).selectExpr("concat('R', id) as review_id", "'some words' as review_body")
    assert reviews.spread_documents(table).rdd.getNumPartitions() == 20
    unique = reviews.unique_reviews(table, ["review_id", "review_body"])
    assert unique.rdd.getNumPartitions() == 20 and unique.count() == 100
