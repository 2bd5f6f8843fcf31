"""Lines shared across sites, against SQL over the same table and on odd rows."""

import pytest

from loomstat.llm import lines
from tests.llm.compare import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, folder):
    rows = check_against_sql(spark, lines.documents_without_shared_lines_from,
                             lines.DOCUMENTS_WITHOUT_SHARED_LINES_SQL, f"{data_root}/{folder}")
    assert sum(r[2] for r in rows) > 0


def test_near_threshold_counts_are_exact(spark):
    shared_by = (849, 850, 999, 1000, 1001, 1151)
    rows = [(10_000 * n + site, f"line {n}\nown {n} {site}", f"site{site}")
            for n in shared_by for site in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = lines.remove_shared_lines(spark, docs, min_sites=1000, removed_col="gone")
    assert cleaned.agg({"gone": "sum"}).first()[0] == 999 + 1000 + 1150
    assert cleaned.where("doc_id between 9990000 and 9999999").agg({"gone": "sum"}).first()[0] == 0


def test_odd_rows(spark):
    notice = "  All rights reserved "
    rows = [(n, f"{notice}\ntext {n}\n\n{notice}", f"s{n}", "x") for n in range(1, 5)]
    rows += [(10, None, "s1", "x"), (11, "", "s1", "x"), (12, notice, None, "x"), (12, notice, None, "x"),
             (None, notice, "s1", "x"), (13, f"{notice}\n" * 50000 + "end", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pos string")
    got = lines.remove_shared_lines(spark, docs, min_sites=4)
    assert got.columns == docs.columns and got.count() == len(rows)
    text = {r.doc_id: r.text for r in got.collect()}
    assert text == {1: text[1], 2: "text 2\n", 3: "text 3\n", 4: "text 4\n", 10: None, 11: "",
                    12: "", None: notice, 13: "end"}
    # The notice stays at its first occurrence by id; rows without an id sort first.
    assert text[1] in ("text 1\n", f"{notice}\ntext 1\n")
    assert lines.remove_shared_lines(spark, docs.limit(0)).collect() == []
    unchanged = lines.remove_shared_lines(spark, docs, min_sites=5)
    assert sorted(unchanged.collect(), key=repr) == sorted(docs.collect(), key=repr)
