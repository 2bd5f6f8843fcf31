import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loomstat.plans import books, friends, reviews, territory, wine
from loomstat.sources.delimited import inferred_schema_report, scan_csv_inferred
from loomstat.sources.partitioned import scan_partition
from loomstat.sources.sinks import write_csv, write_csv_by_key


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="loomstat-test-")


def _write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_sheet_scan_by_position(spark, workdir):
    path = os.path.join(workdir, "sheet.tsv")
    # made-up territories for the test
    _write(path, b'Aland, "x" \tNORTH   \t1200.0\textra\n'
                 b'Bora \tSOUTH \t0.0\n'
                 b'C,d \tNORTH   \t1.5e3\t\t\n')
    got = [tuple(r) for r in territory.scan_sheet(spark, path).collect()]
    assert got == [("NORTH   ", 1200.0), ("SOUTH ", 0.0), ("NORTH   ", 1500.0)]
    counts = {r.region: r.n for r in territory.count_per_region(
        territory.scan_sheet(spark, path).select("region", "region", "population")).collect()}
    assert counts == {"NORTH   ": 2, "SOUTH ": 1}


@pytest.mark.parametrize("bad", [b"Only\tTWO\n", b"X\tR\tnot-a-number\n"])
def test_sheet_scan_fails_on_bad_line(spark, workdir, bad):
    path = os.path.join(workdir, "bad.tsv")
    _write(path, b"Good\tR\t1.0\n" + bad)
    with pytest.raises(Exception):
        territory.scan_sheet(spark, path).collect()


def test_friend_lines_reject_and_count(spark, workdir):
    path = os.path.join(workdir, "friends.csv")
    # made-up people for the test
    _write(path, b"0,Will,33,385\r\n1,Jean-Luc,26,2\r\n2,Ann,,5\r\n3,Bo,x,7\r\n4,Cy,40\r\n1,Jean-Luc,26,2\r\n")
    parsed, rejected = friends.scan_friend_lines(spark, path)
    assert sorted(tuple(r) for r in parsed.collect()) == [(26, 2), (26, 2), (33, 385)]
    assert rejected.count == 3


def test_text_lines_keep_blanks_and_spaces(spark, workdir):
    path = os.path.join(workdir, "book.txt")
    _write(path, "  lead\n\n\tTabbed \nCafé don't\n".encode("utf-8"))
    got = [r.value for r in books.scan_book(spark, path).collect()]
    assert got == ["  lead", "", "\tTabbed ", "Café don't"]


def test_wine_csv_quotes_and_multiline(spark, workdir):
    path = os.path.join(workdir, "wine.csv.gz")
    header = ",".join(wine.WINE_COLUMNS)
    # made-up review rows with quoted commas, doubled quotes and a line break
    body = ('1,US,"Crisp, ""bright""\nfinish",Lot A,90,15.5,CA,Napa,,@t,T1,Red,W\n'
            '2,,plain,,85,,OR,,,,T2,,W2\n')
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(header + "\n" + body)
    rows = wine.scan_reviews_csv(spark, path).orderBy("id").collect()
    assert rows[0].description == 'Crisp, "bright"\nfinish'
    assert rows[0].price == 15.5 and rows[0].points == 90
    assert rows[1].country is None and rows[1].price is None


def test_inferred_schema_report(spark, workdir):
    path = os.path.join(workdir, "calls.csv")
    # made-up calls for the test
    _write(path, b"contact_id,age,job,y\n1,30,admin.,0\n5000000000,,unknown,1\n")
    report = [tuple(r) for r in inferred_schema_report(spark, scan_csv_inferred(spark, path)).collect()]
    assert report == [(0, "contact_id", "bigint"), (1, "age", "int"), (2, "job", "string"), (3, "y", "int")]


def test_partition_scan_keeps_category(spark, workdir, sf_dir):
    base = os.path.join(workdir, "reviews")
    src = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    src.write.partitionBy("product_category").parquet(base)
    got = reviews.scan_category(spark, base, "Electronics")
    assert got.columns == reviews.REVIEW_COLUMNS
    want = src.where(F.col("product_category") == "Electronics")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert scan_partition(spark, base).count() == src.count()


def test_csv_sinks_round_trip(spark, workdir):
    df = spark.createDataFrame([(["a", "b c"], 0), ([], 1), (["x"], 0)], "tokens array<string>, prediction int")
    write_csv(df, os.path.join(workdir, "flat"))
    back = spark.read.csv(os.path.join(workdir, "flat"), schema="tokens string, prediction int")
    assert sorted(tuple(r) for r in back.collect()) == [("[]", 1), ("[a, b c]", 0), ("[x]", 0)]
    write_csv_by_key(df, os.path.join(workdir, "by"), "prediction")
    zero = spark.read.csv(os.path.join(workdir, "by", "prediction=0"), schema="tokens string, p int")
    assert sorted(tuple(r) for r in zero.collect()) == [("[a, b c]", 0), ("[x]", 0)]
    with pytest.raises(Exception):
        write_csv(df, os.path.join(workdir, "flat"))


def test_json_feed_reads_with_declared_schema(spark, workdir):
    from loomstat.streaming.feed import read_post_feed
    from loomstat.streaming.posts import StreamOutput, read_post_texts, run_to_end, start_post_text_stream
    feed = os.path.join(workdir, "feed")
    os.makedirs(feed)
    # made-up posts
    _write(os.path.join(feed, "a.json"),
           b'{"post_id": 1, "created_at": "2026-03-14T08:00:00Z", "text": "#a\\tb"}\n'
           b'{"post_id": 2, "created_at": "2026-03-14T08:00:01Z", "text": "x"}\n')
    stream = read_post_feed(spark, feed, file_format="json")
    assert stream.isStreaming and stream.schema["post_id"].dataType.simpleString() == "bigint"
    out = StreamOutput(os.path.join(workdir, "out"))
    run_to_end(start_post_text_stream(spark, feed, out, file_format="json"))
    assert sorted(tuple(r) for r in read_post_texts(spark, out).collect()) == [(1, "#a\tb"), (2, "x")]
