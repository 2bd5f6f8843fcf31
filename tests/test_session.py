import os
import subprocess
import sys
from pathlib import Path

from loomstat.session import (checkpoint_root, materialize, path_exists, scratch_path)


def test_scratch_paths_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and not path_exists(spark, a)


def test_materialize_round_trip_and_fingerprint(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    back = materialize(df, spark, "roundtrip")
    assert sorted(r.n for r in back.collect()) == list(range(10))
    files = back.inputFiles()
    folder = files[0].rsplit("/", 1)[0]


FRESH_SESSION_JOB = """
import sys
from loomstat.plans import reviews
from loomstat.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert reviews.review_vocabulary_from(spark, sys.argv[1]).count() > 100
"""


def test_job_runs_in_a_session_without_settings(data_root, tmp_path):
    library = str(Path(__file__).parents[1])
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": library}
    subprocess.run([sys.executable, "-c", FRESH_SESSION_JOB, f"{data_root}/sf0.001"], env=env, check=True)
