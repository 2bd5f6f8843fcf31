import os
import tempfile

from loomstat.__main__ import main
from loomstat.jobs import JOBS


def test_jobs_are_callable():
    assert "book-top-words" in JOBS and all(callable(f) for f in JOBS.values())


def test_cli_writes_parquet_and_csv(spark, data_root):
    out = tempfile.mkdtemp(prefix="loomstat-cli-")
    base = f"{data_root}/sf0.001"
    main(["region-summary", base, "--output", os.path.join(out, "summary")])
    got = spark.read.parquet(os.path.join(out, "summary"))
    assert got.columns == ["region", "n", "total_population", "mean_population"]
    main(["book-top-words", base, "--output", os.path.join(out, "words"), "--format", "csv"])
    words = spark.read.option("header", True).csv(os.path.join(out, "words"))
    assert words.count() == 20
