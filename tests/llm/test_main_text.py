"""Main text: pages made up for the test, with and without telling names."""

import itertools
import math
import random

import numpy as np
import pytest

from meterflow.llm.main_text import PageParser, chosen_text, element_features, extract_main_text, main_text, train_text_model

PROSE = "The old mill by the river, long out of use, was sold last week. Its new owner plans a small museum, and the town agreed."


def page(i, article):
    links = "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(8))
    return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><header><div>Site {i}</div></header><nav><ul>{links}</ul></nav>"
            f'<div class="ad">Buy now</div>{article}<footer>&copy; {i} Site</footer></body></html>')


@pytest.fixture(scope="module")
def trained(spark):
    rows = [(i, page(i, f"<article><h1>Title {i}</h1><p>{PROSE}</p><p>{PROSE} {i}</p></article>")) for i in range(60)]
    return train_text_model(spark.createDataFrame(rows, "page_id long, html string"))


def test_article_is_kept_whole_and_surroundings_go(trained):
    html = page(99, f"<article><h1>Caf&eacute;  &amp; bar</h1><p><b>{PROSE}<br><p>a\n b<i>c</i></p><ul><li>one<li>two</ul></article>")
    assert main_text(html, trained).split("\n") == ["Café & bar", PROSE, "a bc", "one", "two"]


def test_formula_stays_in_its_sentence(trained):
    power = '<msup><mi class="name">r</mi><mn>2</mn></msup>'
    formula = f'<math id="f1"><semantics><mrow><mi>π</mi>{power}</mrow><annotation encoding="application/x-tex">\\pi r^2</annotation></semantics></math>'
    html = page(7, f"<article><p>{PROSE}</p><p>A circle covers {formula} of the plane. {PROSE}</p></article>")
    assert main_text(html, trained) == f"{PROSE}\nA circle covers πr2 of the plane. {PROSE}"


def test_comments_forms_and_sidebars_go(trained):
    extra = f'<aside><p>{PROSE}</p></aside><div id="comments"><p>{PROSE}</p></div><form><p>Sign in</p></form><div class="cookie-notice">{PROSE}</div>'
    assert main_text(page(5, f"<article><p>{PROSE} End.</p></article>{extra}"), trained) == PROSE + " End."


@pytest.mark.parametrize("opening, closing", [
    ('<body class="single single-post comments-open">', "</body>"),
    ('<div class="layout has-sidebar">', "</div>"),
    ('<form id="pageForm"><div class="header-wrapper">', "</div></form>"),
])
def test_names_around_the_article_do_not_condemn_it(trained, opening, closing):
    comments = f'<div class="comment-list"><article class="comment"><p>{PROSE} {PROSE} {PROSE}</p></article></div>'
    article = f'<article><h1>Mill sold</h1><p>{PROSE}</p><p class="share-price">A share costs 12 euros, as before.</p><div class="share-buttons">Tell friends</div></article>'
    html = f"<html>{opening}<nav><a href='/'>Home</a></nav>{article}{comments}<aside>{PROSE}</aside><div class='site-footer'>{PROSE}</div>{closing}</html>"
    assert main_text(html, trained).split("\n") == ["Mill sold", PROSE, "A share costs 12 euros, as before."]


def test_chosen_elements_are_the_best_consistent_choice():
    draw = random.Random(3)
    for _ in range(60):
        page = PageParser("".join(draw.choice(["<div>", "<div>", "</div>", "ab ", "abcdef"]) for _ in range(14)))
        element_features(page)
        odds = np.array([draw.uniform(-2, 2) for _ in page.elements])
        worth = lambda kept: sum(odds[i] * (1 + math.log1p(page.elements[i].own)) for i in kept if i)
        numbers = {id(e): i for i, e in enumerate(page.elements)}
        sets = [{0, *some} for n in range(len(odds)) for some in itertools.combinations(range(1, len(odds)), n)]
        best = max((s for s in sets if all(i == 0 or numbers[id(page.elements[i].parent)] in s for i in s)), key=worth)
        texts = ("".join(data for e, data in parts if numbers[id(e)] in best).strip() for _, parts in page.blocks)
        assert chosen_text(page, odds) == "\n".join(t for t in texts if t)


def test_page_that_names_nothing(trained):
    links = "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(8))
    found = main_text(f"<div><ul>{links}</ul></div><div><p>{PROSE}</p><p>{PROSE}</p></div>", trained)
    assert found == f"{PROSE}\n{PROSE}"


def test_odd_pages(spark, trained):
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "<p>x</p></div><", 0), (3, "<" * 5000, 0), (4, "<div>" * 5000, 0)], "page_id long, html string, text int")
    rows = extract_main_text(odd, trained).collect()
    assert len(rows) == 5 and all(isinstance(r.text, str) for r in rows)
    assert train_text_model(odd) is None and main_text("<p>x</p><nav>y</nav>", None) == "x"
    assert extract_main_text(odd.limit(0), None).count() == 0
