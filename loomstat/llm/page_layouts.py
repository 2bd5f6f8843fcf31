"""Labelled example pages for training the main-text model.

Layouts are common page skeletons. Elements marked ``data-main`` hold the article. ``{w}``
stands for a few words, ``{s}`` for a sentence and ``{p}`` for a paragraph; filling them with
random words gives many pages per layout.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    "<head><title>{w}</title></head><nav><ul><li><a>{w}</a></li><li><a>{w}</a></li><li><a>{w}</a></li></ul></nav>"
    '<div class="ad">{s}</div><article data-main><h1>{w}</h1><p>{p}</p><p>{s}</p><p>{w}</p><p>{p}</p></article>'
    "<footer>&copy; {w} {s}</footer>",
    '<head><title>{w}</title></head><div class="cookie notice">{s}</div><header><a>{w}</a><p>{s}</p></header>'
    '<main><article data-main><h1>{w}</h1><p>{w}</p><p>{p}</p><h2>{w}</h2><ul><li>{s}</li><li>{w}</li></ul>'
    '</article><section class="comments"><h3>{w}</h3><p>{p}</p><p>{s}</p></section></main><footer><a>{w}</a></footer>',
    '<head><title>{w}</title></head><div id="menu"><a>{w}</a><a>{w}</a></div><div id="content" data-main><h1>{w}</h1>'
    '<div>{p}</div><div>{s}</div><blockquote>{p}</blockquote></div><div id="sidebar"><h4>{w}</h4><p>{s}</p>'
    '<ul><li><a>{s}</a></li><li><a>{w}</a></li></ul></div><div id="footer">{s}</div>',
    '<head><title>{w}</title></head><div class="header banner"><p>{w}</p></div><div class="post"><div data-main>'
    '<h1>{w}</h1><p>{p}</p></div><div class="ad advert"><p>{p}</p></div><div data-main><p>{p}</p><p>{w}</p></div></div>'
    '<div id="comments"><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></div>'
    '<form><label>{w}</label><p>{s}</p><button>{w}</button></form><div class="footer"><p>{s}</p></div>',
    '<head><title>{w}</title></head><nav><a>{w}</a><a>{w}</a></nav><main data-main><h1>{w}</h1><p>{s}</p><p>{p}</p>'
    "<pre>{p}</pre><table><tr><td>{w}</td><td>{w}</td></tr></table></main><aside><h2>{w}</h2><p>{p}</p></aside>"
    '<div class="newsletter"><form><p>{s}</p></form></div><footer><p>{p}</p></footer>',
    '<head><title>{w}</title></head><div class="wrapper"><ul class="breadcrumb"><li><a>{w}</a></li></ul>'
    '<div class="entry story" data-main><h1>{w}</h1><p>{p}</p><p>{p}</p><p>{w}</p></div>'
    '<div class="share related promo"><p>{s}</p><a>{w}</a></div></div><div class="consent popup"><p>{p}</p></div>',
    "<head><title>{w}</title></head><p><a>{w}</a> <a>{w}</a></p><div data-main><h1>{w}</h1><p>{p}</p><p>{p}</p>"
    "<p>{s}</p><p>{p}</p></div><p>&copy; {w}</p>",
    '<head><title>{w}</title></head><nav><a>{w}</a></nav><article><header data-main><h1>{w}</h1></header>'
    '<div data-main><p>{p}</p><p>{w}</p><p>{p}</p></div><aside class="ad"><p>{s}</p></aside><div data-main><p>{s}</p>'
    "</div><footer><p>{s}</p></footer></article><footer><p>{w}</p></footer>",
    # Without telling names.
    "<head><title>{w}</title></head><div><a>{w}</a> <a>{w}</a> <a>{w}</a></div><div data-main><h1>{w}</h1><p>{s}</p>"
    "<p>{p}</p><h2>{w}</h2><p>{p}</p><p>{w}</p><p>{p}</p></div><div><a>{w}</a><br><a>{w}</a></div><div>&copy; {w}</div>",
    "<head><title>{w}</title></head><table><tr><td><a>{w}</a><br><a>{w}</a><br><a>{w}</a></td><td data-main><h1>{w}</h1>"
    "<p>{p}</p><p>{p}</p><p>{s}</p></td></tr></table><p><small>&copy; {w}</small></p>",
    "<head><title>{w}</title></head><ul><li><a>{w}</a></li><li><a>{w}</a></li></ul><div data-main><h1>{w}</h1>{p}<br>{p}"
    "<br><br>{s}<ul><li>{w}</li><li>{s}</li></ul>{p}</div><ul><li><a>{w}</a></li><li><a>{s}</a></li></ul>",
    "<head><title>{w}</title></head><div data-main><h1>{w}</h1><p>{s}</p><p>{p}</p><blockquote>{s}</blockquote><p>{p}</p></div>"
    "<p><a>{w}</a> <a>{w}</a></p>",
    "<article data-main><p>{p}</p></article>",
    "<head><title>{w}</title></head><nav><a>{w}</a></nav><main><section data-main><h1>{w}</h1><p>{s}</p></section><section data-main>"
    "<h2>{w}</h2><p>{p}</p><p>{p}</p></section></main><footer>{s}</footer>",
    # As common publishing systems write them.
    '<head><title>{w}</title></head><div id="page" class="hfeed site"><header id="masthead" class="site header"><p><a>{w}</a></p>'
    '</header><nav id="site navigation" class="main navigation"><ul class="menu"><li><a>{w}</a></li><li><a>{w}</a></li></ul></nav>'
    '<main id="main" class="site main"><article class="post type hentry"><header class="entry header" data-main><h1 class="entry title">{w}'
    '</h1></header><div class="entry content" data-main><p>{p}</p><p>{p}</p><h2>{w}</h2><p>{s}</p></div><footer class="entry footer">'
    '<a>{w}</a> {w}</footer></article><div id="comments" class="comments area"><h2 class="comments title">{w}</h2><ol class="comment list">'
    '<li class="comment"><p>{p}</p><a class="comment reply link">{w}</a></li></ol><div id="respond" class="comment respond"><h3>{w}</h3>'
    '<form class="comment form"><p>{s}</p><p>{w}</p></form></div></div></main><aside id="secondary" class="widget area"><section '
    'class="widget"><h2>{w}</h2><ul><li><a>{s}</a></li></ul></section></aside><footer class="site footer"><p>{s}</p></footer></div>',
    '<head><title>{w}</title></head><div class="top bar"><a>{w}</a></div><div class="container"><div class="row"><div class="col main">'
    '<div class="article body" data-main><h1>{w}</h1><p class="lead">{s}</p><p>{p}</p><p>{p}</p></div><div class="tags"><a>{w}</a><a>{w}</a>'
    '</div><div class="related posts"><h4>{w}</h4><a>{s}</a><a>{s}</a></div></div><div class="col sidebar"><div class="widget"><h4>{w}</h4>'
    '<p>{s}</p></div></div></div></div><div class="footer"><p>&copy; {w}</p><a>{w}</a></div>',
    '<head><title>{w}</title></head><div class="cookie banner consent"><p>{p}</p><button>{w}</button></div><div role="navigation"><a>{w}</a>'
    '<a>{w}</a></div><div role="main"><div class="story text" data-main><h1>{w}</h1><p>{s}</p><p>{p}</p><p>{p}</p></div><div '
    'class="newsletter signup"><p>{s}</p><form><label>{w}</label></form></div></div><div role="contentinfo"><p>{s}</p></div>',
    '<head><title>{w}</title></head><header><nav><a>{w}</a><a>{w}</a></nav></header><section data-main><h1>{w}</h1><p>{p}</p><figure><figcaption>'
    '{s}</figcaption></figure><p>{p}</p><p>{s}</p></section><section class="comments discussion"><h2>{w}</h2><div class="comment"><b>{w}</b>'
    '<p>{p}</p></div><div class="comment"><b>{w}</b><p>{s}</p></div></section><aside><p>{s}</p></aside><footer><small>&copy; {w}</small></footer>',
    '<head><title>{w}</title></head><div id="header"><h2><a>{w}</a></h2></div><div id="nav"><a>{w}</a><a>{w}</a></div><div class="notice alert">{s}'
    '</div><div id="main"><div class="post body" data-main><h1>{w}</h1><div>{p}</div><div>{w}</div><div>{p}</div></div><div class="ad sponsored">'
    '<p>{s}</p></div></div><div id="sidebar" class="sidebar"><p>{p}</p></div><div id="footer"><p>{p}</p></div>',
]

_SIZES = {"w": (1, 8), "s": (3, 25), "p": (12, 160)}


def example_pages(copies: int = 25, seed: int = 1) -> list[str]:
    """``copies`` filled pages of every layout."""
    rng = random.Random(seed)

    def words(slot: re.Match) -> str:
        parts = ["".join(rng.choices("abcdefghiorstuéñü", k=rng.randint(2, 9)))
                 for _ in range(rng.randint(*_SIZES[slot[1]]))]
        ending = "" if slot[1] == "w" and rng.random() < 0.6 else "."
        return " ".join(parts).capitalize() + ending

    return [re.sub(r"\{(\w)\}", words, layout) for _ in range(copies) for layout in LAYOUTS]
