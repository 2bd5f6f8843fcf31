"""Leaks of test items: alignment against a plain version, planted copies and odd rows."""

import random
import re
import time

import numpy as np

from loomstat.llm import decontamination as leaks


def plain_alignment(document, item):
    table = [[0] * (len(document) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(document, 1):
            table[i][j] = max(0, table[i - 1][j] - 1, table[i][j - 1] - 1,
                              table[i - 1][j - 1] + (2 if a == b else -1))
    return max(map(max, table)) / (2 * len(item))


def test_alignment_matches_plain_version():
    rng = random.Random(6)
    for _ in range(200):
        item = [rng.randint(1, 6) for _ in range(rng.randint(1, 12))]
        document = [rng.randint(0, 6) for _ in range(rng.randint(1, 30))]
        assert leaks.align(np.array(document), np.array(item))[0] == plain_alignment(document, item)


def test_word_hashes_name_words():
    text = "The  same word, THE same_word the; été ÉTÉ 12 日本 x" + " pad" * 70000 + " the"
    words = re.findall(r"[日本]|\w+", text.lower())
    hashes = leaks.word_hashes(text).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(leaks.word_hashes(None)) == len(leaks.word_hashes(" .!")) == 0


def prose(rng, n):
    """Invented words for the test, a few of them very frequent."""
    common = ["the", "of", "and", "to", "in"]
    return [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randint(1, 5000)}" for _ in range(n)]


def edited(rng, words, share):
    out = []
    for word in words:
        kind = rng.random()
        if kind < share / 3:
            continue
        out.append(f"new{rng.randint(1, 999)}" if kind < share * 2 / 3 else word)
        if kind > 1 - share / 3:
            out.append("added")
    return out


def test_planted_copies_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    rng = random.Random(2)
    items = [(n, prose(rng, rng.randint(20, 60))) for n in range(30)]
    docs, planted = [], set()
    for doc in range(400):
        words = prose(rng, rng.randint(30, 900))
        if doc % 4 == 0:
            item, body = items[0] if doc % 8 == 0 else items[doc % 30]  # item 0 is in every eighth text
            at = rng.randint(0, len(words))
            words[at:at] = edited(rng, body, rng.choice([0, 0, 0.1, 0.2]))
            planted.add((doc, item))
        docs.append((doc, " ".join(words).upper() if doc % 3 else ", ".join(words)))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w) + ".") for n, w in items], "item_id long, text string")
    found = leaks.contaminated_documents(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(0.5 <= r.similarity <= 1 for r in found)
    monkeypatch.setattr(leaks, "ITEMS_PER_PASS", 7)  # several passes give the same answer
    again = leaks.contaminated_documents(documents, benchmark).collect()
    assert sorted(again) == sorted(found)
    clean = leaks.drop_contaminated(documents, benchmark).collect()
    assert {r.doc_id for r in clean} == {d for d, _ in docs} - {d for d, _ in planted}


def test_edited_copies_of_a_widespread_item(spark):
    item = [f"q{n}" for n in range(24)]
    copy = " ".join(w for n, w in enumerate(item) if n % 4 != 3)  # every fourth word is missing
    one_run = " ".join(item[n] if n < 3 or n % 3 else f"other{n}" for n in range(24))
    texts = [copy, one_run, " ".join(item[:3]) + " and nothing else"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.contaminated_documents(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {n for n in range(60) if n % 3 != 2}


def test_copies_with_inserted_words(spark):
    item = [f"q{n}" for n in range(20)]
    copy = [w for n, word in enumerate(item) for w in ([word, "so"] if n % 2 else [word])]  # no three words stay together
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, " ".join(item[::-1]))], "id long, text string")
    items = spark.createDataFrame([(5, " ".join(item))], "id long, text string")
    found = leaks.contaminated_documents(docs, items, id_col="id", item_col="id").collect()
    assert [(r.id, r.item_id) for r in found] == [(1, 5)] and 0.5 <= found[0].similarity < 1


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Paris"), (2, "New York"), (3, "東京の人口は何人ですか"), (4, "何人")]
    docs = [(1, "paris!"), (2, "In Paris and New York."), (3, "new york"), (4, "質問：東京の人口は何人ですか？答え"), (5, "何人")]
    found = leaks.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 3), (5, 4)}


def test_items_with_a_common_opening_cost_little():
    rng = random.Random(9)
    opening = "which of the following statements is true about".split()
    bodies = [[f"w{rng.randint(1, 50000)}" for _ in range(20)] for _ in range(5000)]
    text = " ".join(prose(rng, 400) + opening + prose(rng, 400))
    seconds = []
    for start in ([], opening):
        index = leaks.index_items([(n, " ".join(start + body)) for n, body in enumerate(bodies)])
        documents = [text + " ".join(bodies[n]) for n in range(50)]
        begin = time.process_time()
        found = [[item for item, _, _ in leaks._matches(d, index, 0.5)] for d in documents]
        seconds.append(time.process_time() - begin)
        assert found == [[n] for n in range(50)]
    assert seconds[1] <= 3 * seconds[0]


def test_odd_rows(spark):
    item = "which word comes next after this rather short and plain question of ours"
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 1), (None, item, 1), (4, item, 1), (4, item, 1), (5, "pad " * 60000 + item, 1)],
        "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "two words"), (None, "a b c d e")],
                                  "item_id long, text string")
    rows = leaks.contaminated_documents(docs, items.distinct()).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.similarity) for r in rows) == [
        (0, 7, 1.0), (4, 7, 1.0), (4, 7, 1.0), (5, 7, 1.0)]
    assert {r.doc_id for r in leaks.drop_contaminated(docs, items).collect()} == {1, 2}
    assert leaks.contaminated_documents(docs, items.limit(0)).collect() == []
    assert leaks.contaminated_documents(docs.limit(0), items).collect() == []
    assert leaks.drop_contaminated(docs, items.limit(0)).count() == 6
