"""Edit-aware token counts against counting the edited text from scratch."""

import random

from loomstat.llm import token_counts
from loomstat.llm.token_counts import TokenTree, apply_edit, count_tokens, recount_tokens
from loomstat.llm.tokens import load_encoding, vocabulary_path

PIECES = ["word", "Don't", " ", "  ", "\n", "\n\n ", "12", "345", "...", "é", "日本", "'s", "'", "x" * 40, "\t", "🙂"]


def count(text):
    return len(load_encoding(vocabulary_path()).encode(text))


def random_text(rng, n):
    return "".join(rng.choice(PIECES) + rng.choice(["", " ", " "]) for _ in range(n))


def test_random_edits_keep_the_count_right(monkeypatch):
    rng = random.Random(11)
    monkeypatch.setattr(token_counts, "SEGMENT_CHARACTERS", 12)
    for _ in range(150):
        text = random_text(rng, rng.randint(0, 120))
        tree = TokenTree.of_text(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(8):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 3, 30]))
            text, _ = apply_edit(text, tree, start, end, random_text(rng, rng.choice([0, 1, 1, 4])), count)
            assert tree.tokens[1] == count(text) and tree.characters[1] == len(text)


def test_an_edit_encodes_only_its_neighbourhood():
    text = "some plain words in a row " * 4000
    _, encoded = apply_edit(text, TokenTree.of_text(text, count), 50_000, 50_004, "other", count)
    assert encoded < 4 * token_counts.SEGMENT_CHARACTERS


def test_tables_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "one two three", 0), (2, None, 0), (3, "", 0), (4, "long text " * 50000, 0),
                                  (None, "no id", 0), (1, "one two three", 0)], "doc_id long, text string, id int")
    counted = count_tokens(docs, vocabulary_path())
    edits = spark.createDataFrame(
        [(1, 4, 7, "2"), (1, 4, 7, "22222"), (1, 0, 5, "overlaps"), (1, 8, 13, None), (1, 99, 120, "outside"),
         (3, 0, 0, "now a text"), (4, 10, 20, ""), (77, 0, 1, "nobody"), (None, 0, 1, "x"), (1, None, 2, "x")],
        "id long, start long, end long, new string")
    rows = {r.id: r for r in recount_tokens(counted, edits, vocabulary_path()).collect()}
    assert rows[1].tokens == count("one 2 ") and rows[1].edits == 2 and rows[1].tokens_before == 3
    assert rows[2].tokens == 0 and rows[3].tokens == count("now a text")
    assert rows[4].tokens == count("long text " * 49999)
    assert rows[None].tokens == rows[None].tokens_before == count("no id")
    assert recount_tokens(counted, edits.limit(0), vocabulary_path()).count() == 6
    assert recount_tokens(counted.limit(0), edits, vocabulary_path()).count() == 0


def test_all_insertions_at_one_place_are_made(spark):
    docs = spark.createDataFrame([(1, "log:"), (2, None), (3, "abc")], "doc_id long, text string")
    counted = count_tokens(docs, vocabulary_path())
    edits = [(1, 4, 4, f" entry {n}", 900 - n) for n in range(300)] + [(1, 4, 4, " again", n) for n in (1000, 1001)]
    edits += [(2, 0, 0, "b c", 1), (2, 0, 0, "a ", 2), (3, 1, 1, "x", 1), (3, 1, 2, "y", 1), (3, 1, 2, "z z", 2)]
    numbered = spark.createDataFrame(edits, "id long, start long, end long, new string, number long")
    rows = {r.id: r for r in recount_tokens(counted, numbered, vocabulary_path()).collect()}
    log = "log:" + "".join(f" entry {n}" for n in reversed(range(300)))
    assert (rows[1].tokens, rows[1].edits) == (count(log + " again again"), 302)
    assert (rows[2].tokens, rows[2].edits) == (count("b ca "), 2)
    assert (rows[3].tokens, rows[3].edits) == (count("axyc"), 2)
    rows = {r.id: r for r in recount_tokens(counted, numbered.drop("number"), vocabulary_path()).collect()}
    assert (rows[1].edits, rows[2].tokens, rows[2].edits) == (301, count("a b c"), 2)
