"""Main text of made-up pages as common site software lays them out, and of broken ones."""

from __future__ import annotations

import itertools
import time

import pytest

from fieldmart.llm import main_text
from fieldmart.llm.page_blocks import page_blocks

TITLE = "The owls of the valley"
PARAGRAPHS = [
    "Three pairs of owls have nested in the old barn since spring. Their calls carry far at night.",
    "The farmer counts the young each June. This year there were seven, more than ever before.",
    "Nobody knows where they spend the winter.",
]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Birds</a></li></ul></nav>'
SIDEBAR = '<div class="sidebar widget-area"><h3>Latest</h3><ul><li><a href="/x">A jay in the garden</a></li></ul></div>'
FOOTER = '<footer class="site-footer"><p>&copy; The valley society. All rights reserved.</p></footer>'
REMARKS = "<b>Ann</b><p>I heard them too last week. What a lovely sound it was.</p><b>Bo</b><p>So did I.</p>"

PAGES = {
    "self-closing svg": f'<body>{MENU}<svg class="logo"/><article><h1>{TITLE}</h1>{ARTICLE}</article>{FOOTER}',
    "self-closing iframe": f'<body><iframe src="/ad"/><article><h1>{TITLE}</h1>{ARTICLE}</article>{FOOTER}',
    "telling body classes": (
        f'<body class="post-template has-sidebar header-fixed comments-open">{MENU}<div class="site-content"><article>'
        f"<h1>{TITLE}</h1>{ARTICLE}</article></div>{SIDEBAR}{FOOTER}"
    ),
    "sidebar layout": f'<body><div class="sidebar-layout">{MENU}<div class="entry"><h1>{TITLE}</h1>{ARTICLE}</div>{SIDEBAR}</div>{FOOTER}',
    "wiki": (
        f'<body><div id="mw-navigation"><ul><li><a href="/r">Random page</a></li></ul></div><div id="bodyContent">'
        f'<h1 id="firstHeading">{TITLE}</h1><div class="mw-parser-output">{ARTICLE}</div></div>{FOOTER}'
    ),
    "comments in main": f'<body>{MENU}<main><h1>{TITLE}</h1>{ARTICLE}<div class="comments-area">{REMARKS}</div></main>{FOOTER}',
    "comment service": f'<body><article><h1>{TITLE}</h1>{ARTICLE}<div id="disqus_thread">{REMARKS}</div></article>{FOOTER}',
    "nothing named": f"<html><body><h1>{TITLE}</h1>{ARTICLE}</body></html>",
}


@pytest.fixture(scope="module")
def model():
    return main_text.train_on()


@pytest.mark.parametrize("layout", PAGES)
def test_the_article_is_whole_and_alone(model, layout):
    assert model.text(PAGES[layout]) == "\n\n".join([TITLE, *PARAGRAPHS])


def test_decoding_finds_the_best_of_all_labellings(model):
    page = MENU + f"<h1>{TITLE}</h1>" + SIDEBAR + ARTICLE + '<p class="ad">Buy seeds.</p>' + FOOTER
    blocks = page_blocks(page)

    def score(labels: tuple[bool, ...]) -> float:
        own = sum(
            sum(model.weights.get(f, 0.0) for f in main_text.features(b)) for b, label in zip(blocks, labels) if label
        )
        return own + sum(model.agree[a][b] for a, b in zip(labels, labels[1:]))

    best = max(itertools.product([False, True], repeat=len(blocks)), key=score)
    assert model.labels(blocks) == list(best)


@pytest.mark.parametrize("unit", ["<div>", "<div ", '<a "', "<!-", "<svg", "<b>", "<b><div></b>"])
def test_broken_pages_take_time_in_proportion(unit):
    start = time.process_time()
    page_blocks(unit * (1_000_000 // len(unit)))
    # About a second; pages that cost the square of their length would take minutes.
    assert time.process_time() - start < 10
