"""Which blocks of a page are main text: unusual layouts, held-out pages and the decoder against all label paths. All pages are made up."""

from itertools import product

import numpy as np
import pytest

from orderlens.llm import html_text

ARTICLE = "<h1>Title here</h1><p>Mardon telu fira bonde casil rumo tepa lin gorda mes.</p><p>Second paragraph ilo mena rosta, telu bon fira.</p>"


@pytest.fixture(scope="module")
def field():
    return html_text.train_field(html_text.labelled_pages(400))


@pytest.mark.parametrize("opening", ["<div class='col-md-8'>", "<div id='bodyContent'>", "<div>", "<div class=xq7>", "<div class=container><div class=row><div class='col-8'>"])
def test_articles_without_a_telling_name(field, opening):
    page = (
        "<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav>"
        f"{opening}{ARTICLE}{'</div>' * opening.count('<div')}"
        "<div class='sidebar'><h3>Popular</h3><ul><li><a href=/>One</a></li></ul></div><footer>Copyright line</footer></body></html>"
    )
    assert html_text.main_text(field, page) == "Title here\nMardon telu fira bonde casil rumo tepa lin gorda mes.\nSecond paragraph ilo mena rosta, telu bon fira."


def test_held_out_pages(field):
    pages = html_text.labelled_pages(200, seed=77)
    right = [a == b for page in pages for a, (_, b) in zip(html_text.best_labels(field, [b for b, _ in page]), page, strict=True)]
    assert np.mean(right) > 0.97


@pytest.mark.parametrize("seed", range(5))
def test_best_path_of_all(seed):
    draw = np.random.default_rng(seed)
    names = list("abcde")
    field = html_text.BlockField({n: draw.normal(size=2) for n in names}, draw.normal(size=(2, 2)))
    blocks = [html_text.Block("x", frozenset(draw.choice(names, 2))) for _ in range(7)]

    def score(path):
        return sum(field.weights[f][k] for b, k in zip(blocks, path, strict=True) for f in b.features) + sum(field.follow[a, b] for a, b in zip(path, path[1:]))

    assert tuple(html_text.best_labels(field, blocks)) == max(product((0, 1), repeat=7), key=score)
