"""Extraction of main texts: exact messages, held-out pages, odd markup.  All pages are made up for the tests."""

import itertools

import numpy as np
import pytest

from featurecast.llm.page_layouts import labelled_pages
from featurecast.llm.page_text import ContentModel, Forest, PageTree, extract_main_text, fit_content_model


@pytest.fixture(scope="module")
def model():
    return fit_content_model()


def test_marginals_match_enumeration():
    tree = PageTree('<div class="a"><p>one two.</p><ul><li>x<li>y</ul></div><nav><a>z</a></nav>')
    numbers = {feature: k for k, feature in enumerate(sorted({f for features in tree.features for f in features}))}
    model, random = ContentModel(numbers), np.random.default_rng(2)
    model.weights, model.links = random.standard_normal(len(numbers)), random.standard_normal((3, 2, 2))
    size, total, content = len(tree.parents), 0.0, 0.0
    for states in itertools.product((0, 1), repeat=size):
        score = sum(model.weights[numbers[f]] for node in range(size) if states[node] for f in tree.features[node])
        score += sum(model.links[tree.kinds[k], states[tree.parents[k]], states[k]] for k in range(1, size))
        total, content = total + np.exp(score), content + np.exp(score) * np.array(states)
    assert np.allclose(model.marginals(Forest([PageTree("<p>other"), tree], numbers))[0][-size:], content / total)


def test_held_out_pages(model):
    trees = [PageTree(html) for html in labelled_pages(200, seed=77)]
    found = model.marginals(Forest(trees, model.numbers))[0] > 0.5
    right = [state == label for state, label, text in zip(found, (x for t in trees for x in t.labels), (x for t in trees for x in t.texts)) if text]
    assert np.mean(right) > 0.98


PAGE = """<!DOCTYPE html><html><head><title>No title</title><script>var t="</p><p>no</p>";</script><style>p{}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="a">Home</a><li><a href="b">News</a></ul></nav>
<article><h1>A   title &amp; more</h1><p>First <b>bo</b>ld&nbsp;paragraph,<br>with a break. <!-- no --><p>Second one &lt;here&gt;.
<div class="ad">Buy this now!</div><ul><li>An item</li><li>Another item</li></ul>
<section class="comments"><h3>1 comment</h3><div class="comment"><p>Thanks, I liked this a lot.</p></div></section></article>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="c">What a story</a></ul></aside><footer>&copy; Site</footer></body></html>"""


def test_whole_articles_without_the_page_around_them(spark, model):
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (2, "v", "", 0), (None, "w", "<nav><a href='x'>Only a menu</a></nav>", 0), (5, "x", "<" * 40 + "<![odd[", 0)]
    long = "<article>" + "".join(f"<p>This is sentence number {k} of the text.</p>" for k in range(20_000)) + "</article>"
    pages = spark.createDataFrame([*rows, (6, "y", long, 0)], "page_id long, url string, html string, text int").repartition(2)
    found = {(r.page_id, r.url): (r.text, r.n_chars) for r in extract_main_text(pages, model).collect()}
    assert len(found) == 6
    text = "A title & more First bold paragraph, with a break. Second one <here>. An item Another item"
    assert found[1, "u"] == (text, len(text))
    assert found[2, None] == found[2, "v"] == found[None, "w"] == ("", 0)
    assert found[6, "y"][0].count("sentence") == 20_000
    assert extract_main_text(pages.where("false"), model).count() == 0


def test_deeply_nested_pages(model):
    assert model.main_texts(["<div>" * 2000 + "text" + "</div>" * 3000]) is not None
