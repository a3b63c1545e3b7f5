"""Tests for HTML parsing and main-text extraction. All pages here, including malformed ones, are synthetic."""

import html
import re
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetframe.llm.html_blocks import parse_blocks
from facetframe.llm.html_examples import generate_synthetic_pages
from facetframe.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    extract_page_text,
    train_content_model,
)
from facetframe.llm.min_cut import solve_min_cut
from facetframe.llm.queries import page_texts
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, frame, prose


def line(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


ARTICLE = ["A headline", line(1, 60), "Short.", line(2, 45), line(3, 30)]
HTML_PARTS = {
    "title": f"<h1>{ARTICLE[0]}</h1>",
    "subtitle": f"<h2>{ARTICLE[0]}</h2>",
    "first": f"<p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p>",
    "second": f"<p>{ARTICLE[3][:20]}<a href=x>{ARTICLE[3][20:50]}</a>{ARTICLE[3][50:]}<p>{ARTICLE[4]}</p>",
    "lines": "<br><br>".join(ARTICLE[1:]),
    "links": "<ul>"
    + "".join(f"<li><a href='/{n}'>{line(n, 3)}</a>" for n in range(10, 16))
    + "</ul>",
    "advert": line(20, 25),
    "legal": "<p>&copy; 2020 Example. All rights reserved.</p>",
    "remarks": "".join(
        f"<div><b>reader{n}</b><p>{line(n, 70)}</p></div>" for n in range(30, 40)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{links}</header><main><article><header>{title}</header>{first}
        <aside>{advert}</aside>{second}<footer>{links}</footer></article>
        <section id=comments><article>{remarks}</article></section></main><footer>{legal}</footer>""",
    "named": """<div class=cookie-bar>{advert}</div><div id=topNav>{links}</div><div class="post has-comments">{title}
        {first}<div class=ad_slot>{advert}</div>{second}<form><label>Mail</label><input></form></div>
        <div class=sidebar><p>{advert}</p></div>""",
    "tagged": "<article class='post tag-social'>{title}{first}{second}</article><div id=comments>{remarks}</div>",
    "commented": "<div class=content>{title}{first}{second}<div class=comment-list>{remarks}</div></div>{legal}",
    "anonymous": """<div>{links}</div><div><div>{title}{first}{second}{links}</div><div>{links}</div></div>
        <div>{legal}</div>""",
    "anonymous remarks": """<div>{links}</div><div>{title}{first}{second}</div>
        <div><h3>10 replies</h3>{remarks}</div>{legal}""",
    "split": """{links}{title}<div class=a1>{first}</div><div class=b2><a href=y>{advert}</a></div>
        <div class=a1>{second}</div>""",
    "table": "<table><tr><td>{links}<td>{title}{lines}<tr><td colspan=2>{legal}</table>",
    "wrapped in a form": "<form><nav>{links}</nav><div>{title}{first}{second}</div><footer>{legal}</footer></form>",
    "form after a link": "<a href=#c>Skip</a><form>{links}<div id=content>{subtitle}{first}{second}</div></form>",
    "described wrapper": """<div class='site has-sidebar'><div>{subtitle}{first}{second}</div></div>
        <div id=comments>{remarks}</div>""",
    "categorised": "<article class='category-legal tag-social'>{subtitle}{first}{second}</article>{legal}",
    "framed": "<div class=layout-sidebar><article>{subtitle}{first}{second}</article><aside>{remarks}</aside></div>",
    "unclosed menu": "<nav>{links}<article>{title}{first}{second}</article><footer>{legal}</footer>",
    "header of a post": "<div class=post><div class=entry-header>{title}</div><div>{first}{second}</div></div>",
    "comments inside": "<article>{title}{first}{second}<section><h2>Comments</h2>{remarks}</section></article>",
    "comments as articles": """<article>{title}{first}{second}</article>
        <section><h3>1 Comment</h3><article>{advert}{advert}{remarks}</article></section>""",
    "comments first": """<nav>{links}</nav><div><div><div><h3>Comments</h3></div>{remarks}</div>
        <article>{subtitle}{first}{second}</article></div>""",
    "adverts inside": """<article>{title}{first}<div>Advertisement</div><ins class='wide adsbygoogle'>{advert}</ins>
        {second}</article>""",
    "behind a dialog": """<div aria-hidden=true><nav>{links}</nav><article>{subtitle}{first}{second}</article></div>
        <div role=dialog>{remarks}</div>""",
    "custom elements": """<article>{title}{first}<cookie-banner>{advert}</cookie-banner>{second}
        <app-comments class=comments>{remarks}</app-comments></article>""",
    "inline furniture": "<article>{title}{first}<span class='share social'>Share this story</span>{second}</article>",
    "German comments": "<article>{title}{first}{second}<section><h2>Kommentare</h2><p>{advert}</p></section></article>",
    "flat comments": "<article>{title}{first}{second}<h3>2 commentaires</h3><p>{advert}</p>{remarks}</article>",
    **{
        f"{tag} {name}": f"<nav>{{links}}</nav><article>{{title}}{{first}}<{tag} {name}>{{second}}</{tag}></article>"
        for tag in ("section", "div")
        for name in (
            *(
                f"id={name}"
                for name in "discussion related-work side-effects legal-status binary-search 9ad3".split()
            ),
            "class=share-price",
        )
    },
}


@pytest.fixture(scope="module")
def model(spark) -> ContentModel:
    return train_content_model(generate_synthetic_pages(spark))


def test_held_out_accuracy(spark, model):
    pages = generate_synthetic_pages(spark, count=300, seed=1).collect()
    expected = {
        (i, block) for i, page in enumerate(pages) for block in page.text.split("\n")
    }
    actual = {
        (i, block)
        for i, page in enumerate(pages)
        for block in extract_page_text(page.html, model).split("\n")
    }
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**HTML_PARTS)}</body></html>"
    assert extract_page_text(page, model).split("\n") == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>{links}</nav><div id=comments><article>{remarks}</article></div>",
        "<div class=sidebar><p>{advert}</p></div><aside><article>{first}</article></aside>",
        "<form><p>{advert}</p></form><footer><div class=content>{first}</div></footer>",
    ],
    ids=["comments", "teasers", "footer"],
)
def test_boilerplate_only_page_returns_empty_text(model, layout):
    assert extract_page_text(layout.format(**HTML_PARTS), model) == ""


def test_named_inline_elements_are_classified_separately_and_rejoined(model):
    expected_lines = {
        "It closed at <b class=share-price>4</b>.5 <local-time>today</local-time>.": "It closed at 4.5 today.",
        f"{ARTICLE[1]} <span class='share social'>Share this</span>": ARTICLE[1],
        "<code>x = 1 <span class=comment># one</span></code>": "x = 1 # one",
    }
    page = f"<article>{HTML_PARTS['title']}{''.join(f'<p id=9ad3>{markup}</p>' for markup in expected_lines)}</article>"
    assert extract_page_text(page, model).split("\n") == [
        ARTICLE[0],
        *expected_lines.values(),
    ]


def test_smoothing_keeps_borderline_blocks_surrounded_by_content(model):
    layout = "<div>{first}<p>See also <a href=x>{link}</a></p>{second}</div>"
    pages = [layout.format(link="x" * size, **HTML_PARTS) for size in range(40)]
    unsmoothed = replace(model, adjacent=0, same_container=0, sibling_containers=0)
    n_smoothed, n_unsmoothed = (
        sum("See also" in extract_page_text(page, m) for page in pages)
        for m in (model, unsmoothed)
    )
    assert 0 < n_unsmoothed < n_smoothed


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<P>a&amp;b &#233;&#x41; &lt;i&gt;\n\t&nbsp;c</P>", ["a&b éA <i> c"]),
        ("<p>un<b>bro</b>ken<br>next<p>last", ["unbroken", "next", "last"]),
        ('a<script>"</p>"</script><style>p{}</STYLE ><!-- <p>no -->b', ["ab"]),
        ("<p title='1 > 0'>1 < 2 <img alt=\"a>b\">ok", ["1 < 2 ok"]),
        ("<p hidden>no</p><div style='DISPLAY: none'><p>no</div>yes", ["yes"]),
        ("<svg><text>no</text></svg><button>no</button>yes", ["yes"]),
        ("<b><p>one</b> two</p></div></span>three<a href='cut", ["one two", "three"]),
        (f"a&#{'9' * 5000};b<script>never closed", ["a�b"]),
    ],
    ids=[
        "references",
        "breaks",
        "scripts",
        "brackets",
        "hidden",
        "controls",
        "misnested",
        "overlong",
    ],
)
def test_parse_blocks(markup, texts):
    assert [block.text for block in parse_blocks(markup)[0]] == texts


TAG_SOUP_STRATEGY = st.from_regex(
    r"</?(a|b|p|li|ul|td|tr|table|svg|div|h1)( hidden)?/?>|[x <]", fullmatch=True
)


@DETERMINISTIC_SETTINGS
@given(st.lists(TAG_SOUP_STRATEGY, max_size=30))
def test_malformed_html_returns_subset_of_parsed_blocks(model, fragments):
    page = "".join(fragments)
    assert set(extract_page_text(page, model).split("\n")) <= {
        "",
        *(block.text for block in parse_blocks(page)[0]),
    }


NODE_STRATEGY = st.integers(0, 6)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODE_STRATEGY, NODE_STRATEGY, st.integers(0, 9))),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def objective(labels) -> int:
        cut_cost = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(gain for gain, keep in zip(gains, labels) if keep) - cut_cost

    assert objective(solve_min_cut(gains, edges)) == max(
        map(objective, product([False, True], repeat=7))
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)


def test_very_long_and_deeply_nested_pages(model):
    assert (
        extract_page_text(
            f"<nav>menu</nav><article>{'<p>A line.' * 30_000}</article>", model
        ).count("\n")
        == 29_999
    )
    assert extract_page_text("<div><span>" * 20_000 + ARTICLE[1], model) == ARTICLE[1]


def test_edge_case_inputs(spark, model):
    rows = [
        (None, "old"),
        ("", "old"),
        (f"<nav>{HTML_PARTS['links']}</nav>", "old"),
        *[("Just text.", "old")] * 2,
    ]
    texts_df = extract_main_text(
        frame(spark, rows, "html string, text string"), model
    ).select("text")
    assert_rows_equal(texts_df, [("",)] * 3 + [("Just text.",)] * 2)
    assert extract_main_text(frame(spark, [], "html string"), model).collect() == []
    assert (
        extract_page_text(
            "Just text.",
            train_content_model(
                frame(spark, [(None, None)], "html string, text string")
            ),
        )
        == ""
    )
