"""Main-text extraction on held-out layouts, on real-looking pages and on broken markup."""

import random
import re
import time
from itertools import product

import numpy as np

from loomstat.llm import pages
from loomstat.llm.page_layouts import LAYOUTS, example_pages


def test_held_out_layouts_are_labelled():
    """Train without one layout at a time and label its pages."""
    read = [pages.read_blocks(p) for p in example_pages(copies=8, seed=2)]
    right = total = 0
    for left_out in range(len(LAYOUTS)):
        model = pages.fit_block_model([b for i, b in enumerate(read) if i % len(LAYOUTS) != left_out], epochs=12)
        for blocks in read[left_out::len(LAYOUTS)]:
            right += sum(a == b.main for a, b in zip(model.main_blocks(blocks), blocks))
            total += len(blocks)
    assert right / total >= 0.95


def test_decoding_and_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    for _ in range(20):
        own, stay = rng.normal(size=6) * 2, rng.normal(size=(2, 2))
        model = pages.BlockModel({f"x{i}": i for i in range(6)}, own, stay)
        blocks = [pages.Block("t", frozenset({f"x{i}"}), 0, False) for i in range(6)]
        total = {labels: sum(own[i] for i in range(6) if labels[i]) + sum(stay[a, b] for a, b in zip(labels, labels[1:]))
                 + max(stay[0, labels[0]], stay[1, labels[0]]) for labels in product((0, 1), repeat=6)}
        assert tuple(map(int, model.main_blocks(blocks))) == max(total, key=total.get)
        chance, _ = pages._marginals(own, stay)
        odds = {x: np.exp(v - max(stay[0, x[0]], stay[1, x[0]])) for x, v in total.items()}
        want = [sum(v for x, v in odds.items() if x[i]) / sum(odds.values()) for i in range(6)]
        assert np.allclose(chance, want)


def article_text(html):
    """Blocks of the article element of the sample pages, which hold paragraphs and breaks only."""
    import html as entities
    inside = re.search(r"<article>(.*?)(?:</article>|$)", html, re.S)[1]
    blocks = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", inside))
    return "\n".join(t for b in blocks if (t := " ".join(entities.unescape(b).split())))


def test_article_of_every_sample_page(spark, sf_dir):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    rows = pages.page_texts_from(spark, sf_dir).collect()
    assert len(rows) == len(html)
    wrong = [r.page_id for r in rows if r.text != article_text(html[r.page_id])]
    assert not wrong
    assert all(r.n_chars == len(r.text) for r in rows)


def test_any_markup_is_read_in_one_pass():
    """Random broken markup raises nothing, and long junk takes no longer than its length allows."""
    rng = random.Random(6)
    bits = ["<", "</", ">", "<!", "<!--", "-->", "<![", "]]>", "p", "div", " class='", '"', "'", "=", "&amp;", "&#99999999999;",
            "text ", "script", "<p>", "</p>", "<li>", "<template>", "\n", "/", "<a href=", "é", "\0"]
    for _ in range(5000):
        pages.read_blocks("".join(rng.choices(bits, k=rng.randint(1, 30))))
    for junk in ("<a ", "<![ if x ", "<a href='x", "<!--", "</", "<a = ", "<script>", "&#x", "< "):
        start = time.process_time()
        pages.read_blocks(junk * (1_000_000 // len(junk)))
        assert time.process_time() - start < 1


def test_hidden_parts_and_tag_endings():
    page = ("<p title='a > b' class=don't>One<noscript><b>no</b></noscript> two</p><template><div><p>no</p></div></template>"
            "<select><option>no</select><textarea><p>no</textarea><![CDATA[no]]><!-- <p>no --><SCRIPT>'<p>no'</SCRIPT >"
            "<p>5 < 6 &lt; 7<p>three</p><p")
    assert [b.text for b in pages.read_blocks(page)] == ["One two", "5 < 6 < 7", "three"]


def test_odd_pages(spark):
    page = ("<html><nav><a href=x>Home</a></nav><div class='cookie notice'>We use cookies here.</div><article><h1>A &amp; B"
            "</h1><p>First&nbsp;line\n of text that is long enough to read.<p>Yes.<script>var x='<p>no</p>'</script></article>"
            "<section id=comments><p>I disagree with all of this, says a reader.</p></section><footer>&copy; Me</footer>")
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (None, None, "<p"), (5, "u", "<![if x]>" + page),
            (6, "u", "<div>" * 20000 + "</b>" * 20000), (7, "u", "<article><p>" + "very long text. " * 100000)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")
    text = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert text[1] == text[5] == "A & B\nFirst line of text that is long enough to read.\nYes."
    assert text[2] == text[3] == text[None] == text[6] == ""
    assert len(text[7]) == 16 * 100000 - 1
    assert pages.extract_main_text(table.limit(0)).collect() == []
