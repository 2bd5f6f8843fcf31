"""Language identification: held-out accuracy, calibration and odd rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from loomstat.llm import languages


def test_held_out_documents(spark, data_root):
    predicted = languages.document_languages_from(spark, f"{data_root}/sf0.1")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    row = predicted.join(docs, "doc_id").where("held_out AND lang IS NOT NULL").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int")).alias("accuracy"), F.avg("score").alias("score"),
        F.avg(F.when(F.col("reliable"), (F.col("lang_pred") == F.col("lang")).cast("int"))).alias("trusted")).first()
    assert row.accuracy > 0.98 and row.trusted >= row.accuracy
    assert abs(row.score - row.accuracy) < 0.03


def test_odd_rows(spark):
    texts = ["the cat and the dog were there", "der hund und die katze waren dort"]
    rows = [(n, texts[n % 2] + f" {n}", ["en", "de"][n % 2]) for n in range(60)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "12 %% 7", "en"), (103, texts[1] * 9000, None),
             (None, texts[0], None), (104, "é", None), (104, "é", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    model = languages.train_on_documents(docs)
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(found[n].lang_pred == ["en", "de"][n % 2] for n in range(60))
    assert {found[n].lang_pred for n in (100, 101, 102)} == {"und"} and found[100].score == 0
    assert found[103].lang_pred == "de" and found[None].lang_pred == "en"
    assert found[104].lang_pred in ("de", "en") and 0 <= found[104].score <= 1
    untrained = languages.train_on_documents(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, untrained).collect()} == {"und"}


def test_every_language_is_learned(spark):
    """Invented languages, more than embeddings have dimensions; one has only very long texts."""
    rng = random.Random(4)
    letters = {f"l{n}": rng.sample("abcdefghijklmnopqrstuvwxyz", 9) for n in range(15)}
    spoken = {lang: ["".join(rng.choices(own, k=rng.randint(2, 7))) for _ in range(40)] for lang, own in letters.items()}
    rows = [(n, " ".join(rng.choices(spoken[lang], k=12000 if lang == "l7" else 30)), lang)
            for n, lang in enumerate(list(spoken) * 25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_on_documents(docs)
    assert model.languages == sorted(spoken)
    texts = [(n, " ".join(rng.choices(words, k=25))) for n, words in enumerate(spoken.values())]
    found = languages.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == dict(enumerate(spoken))


def test_scores_are_averages_over_all_letter_groups():
    rng = np.random.default_rng(3)
    for text in ("Ab, c!", "x", "one two  2 three"):
        words = re.sub("[^a-z]+", " ", f" {text.lower()} ")
        groups = [words[i:i + n] for n in (2, 3) for i in range(len(words) - n + 1)]
        buckets = languages.subwords(text)
        assert len(buckets) == len(groups)
        assert len(set(zip(groups, buckets.tolist()))) == len(set(groups))
        table, output, bias = rng.normal(size=(languages.BUCKETS, 4)), rng.normal(size=(4, 3)), rng.normal(size=3)
        odds = [sum(sum(table[b][d] for b in buckets) / len(buckets) * output[d][k] for d in range(4)) + bias[k] for k in range(3)]
        want = np.exp(odds) / np.exp(odds).sum()
        for model in (languages.LanguageModel(["a", "b", "c"], table, output, bias),
                      languages.LanguageModel(["a", "b", "c"], table @ output, None, bias)):
            assert np.allclose(model.probabilities(buckets), want)
