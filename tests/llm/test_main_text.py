"""Tests for main text extraction. The pages, ads and user comments are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import path_roles
from recordflow.llm.main_text import extract_main_text, main_text
from recordflow.llm.queries import page_texts
from tests.llm.support import index_by_id, create_df
from tests.support import to_dicts, input_rows

FIRST_PARAGRAPH = "The river rose overnight, and by dawn, the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers, who had warned of this for years, want a higher wall. It will be costly."
BOILERPLATE = "Buy now, save more, and tell your friends. " * 12
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ["Home", "World news", "Sport"]
)
USER_COMMENTS = (
    "<div><b>Ann</b><p>I was there, and it was far worse than this. Shame on them!</div>"
    * 8
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Next</h2><ul><li>Pumps<li>Sand</ul><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}"
    f"<footer>{BOILERPLATE}</footer></article></main><aside><p>{BOILERPLATE}</aside><form><p>{BOILERPLATE}</form>",
    "named": f'<div class="cookie-notice">{BOILERPLATE}</div>'
    '<div class="page has-sidebar"><div id="story">'
    f'{ARTICLE}<div class="adSlot">{BOILERPLATE}</div></div><div class="sidebar"><p>{BOILERPLATE}</div></div>'
    f'<section id="comments"><article><p>{BOILERPLATE}</article></section>',
    "anonymous": f'<div class="a"><ul>{MENU}</ul></div><div class="b">{ARTICLE}</div>'
    '<div class="c"><p>Follow us.<p>Made with care</div><div class="d">Since 1999, all ours.</div>',
    "flat": f"<div><ul>{MENU}</ul></div><div>Welcome back.</div>{ARTICLE}<div>Since 1999.</div>",
    "table": f'<table><tr><td class="l"><ul>{MENU}</ul><td class="m">{ARTICLE}'
    "<tr><td>Since 1999.</table>",
    "titled": f"<article><header><h1>Flood</h1><p>By A. Roe</header><div>{ARTICLE[14:]}</div>"
    f"<ul class='more'>{MENU}</ul></article>",
    "bare divs": f"<div><h1><a href=/>Site</a></h1><ul>{MENU}</ul></div><div><p>{BOILERPLATE}</div>"
    f"<div>{ARTICLE}</div><div><h3>Readers say</h3>{USER_COMMENTS}</div>",
    "remarks inside": f'<div class="k">{ARTICLE}<h3>Readers say</h3>'
    f'<div class="q">{USER_COMMENTS}</div></div>',
    "one remark inside": f"<article>{ARTICLE}<div><h3>Readers say</h3>"
    "<div><b>Ann</b><p>It was far worse.</div></div></article>",
    "split": f'<div><div class="t"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div>'
    '<div class="u">Buy now, save more.</div>'
    f'<div class="t"><h2>Next</h2><table><tr><td>Pumps<td>Sand</table><p>{SECOND_PARAGRAPH}</div></div>',
    "lead apart": f'<h2>Site</h2><article><h2>Flood</h2><p class="lead">{FIRST_PARAGRAPH}<div><h3>Next</h3>'
    f"<blockquote>Pumps</blockquote><pre>Sand</pre><p>{SECOND_PARAGRAPH}</div></article>",
    "in a form": f'<form><div class="x">{ARTICLE}<p hidden>{BOILERPLATE}</p>'
    "<button>Send</button></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><title>Flood</title><body><!-- <p>{BOILERPLATE} -->{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "Next",
        "Pumps",
        "Sand",
        SECOND_PARAGRAPH,
    ]


def test_keeps_heading_with_boilerplate_like_id():
    page = f'<article><p>{FIRST_PARAGRAPH}<h2 id="side-effects">Side effects</h2><p>{SECOND_PARAGRAPH}</article>'
    assert main_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        "Side effects",
        SECOND_PARAGRAPH,
    ]


IN_ARTICLE_CASES = {
    '<section id="side-effects"><h2>Side effects</h2><p>None.</section>': [
        "Side effects",
        "None.",
    ],
    '<section id="related-work"><p>Some.</section>': ["Some."],
    f'<div class="social-history"><p>{SECOND_PARAGRAPH}</div>': [SECOND_PARAGRAPH],
    "<div>He said no.</div>": ["He said no."],
    '<h2>Code</h2><div class="a"><div class="b"><pre>x = 1</pre></div></div>': [
        "Code",
        "x = 1",
    ],
    "<div><table><tr><th>Year<tr><td>1<td>2<td><p>3</table></div>": [
        "Year",
        "1",
        "2",
        "3",
    ],
    "<ul><li>See <a href=/r>the whole report of the engineers</a></ul>": [
        "See the whole report of the engineers"
    ],
    "<h2>The end</h2>": ["The end"],
    f'<div class="ad no-print">{BOILERPLATE}</div>': [],
    f'<div class="ad-leaderboard">{BOILERPLATE}</div>': [],
    f'<section class="commentlist"><h3>Readers say</h3>{USER_COMMENTS}</section>': [],
    f'<div class="related-posts"><p>{BOILERPLATE}</div>': [],
    '<div class="share-this">Tell a friend</div>': [],
}


@pytest.mark.parametrize("markup", IN_ARTICLE_CASES, ids=lambda markup: markup[:40])
def test_keeps_content_and_removes_boilerplate_inside_article(markup):
    expected = IN_ARTICLE_CASES[markup]
    in_middle = f"<p>{FIRST_PARAGRAPH}{markup}<p>{SECOND_PARAGRAPH}"
    at_end = f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}{markup}"
    assert main_text(f"<article>{in_middle}</article>").split("\n") == [
        FIRST_PARAGRAPH,
        *expected,
        SECOND_PARAGRAPH,
    ]
    assert main_text(f"<article>{at_end}</article>").split("\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *expected,
    ]


def test_keeps_lead_paragraph_despite_boilerplate_like_category_class():
    header = f"<header><h2>Flood</h2><p>{FIRST_PARAGRAPH}</header>"
    body = f"<p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH} {SECOND_PARAGRAPH}" * 9
    page = (
        f'<title>Site</title><article class="post category-social-media">{header}{body}'
    )
    assert main_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *[f"{SECOND_PARAGRAPH} {SECOND_PARAGRAPH} {SECOND_PARAGRAPH}"] * 9,
    ]


def test_path_ratios_extract_sample_articles_without_tag_or_name_hints(
    sample_dir, monkeypatch
):
    pages = [page["html"] for page in input_rows(sample_dir, "pages")]
    expected = list(map(main_text, pages))
    for (
        attr_name
    ) in (
        "FURNITURE_TAGS FURNITURE_NAMES VAGUE_NAMES CONTENT_TAGS CONTENT_NAMES".split()
    ):
        monkeypatch.setattr(path_roles, attr_name, frozenset())
    assert list(map(main_text, pages)) == expected


def test_unlabeled_tag_paths_are_filtered_by_score_threshold():
    def score(texts):
        length = sum(map(len, texts))
        punctuation_count = sum(text.count(",") for text in texts)
        return (
            length
            / len(texts) ** 0.5
            * (1 + punctuation_count / len(texts) ** 0.5) ** 0.5
        )

    def random_text():
        return "w" + "".join(rng.choices("wwww,", k=rng.randrange(60)))

    rng = random.Random(0)
    for _ in range(300):
        texts_by_tag = {
            tag: [random_text() for _ in range(rng.randint(1, 5))]
            for tag in ("p", "address")
        }
        page = "".join(
            f"<{tag}>{text}</{tag}>"
            for tag, texts in texts_by_tag.items()
            for text in texts
        )
        threshold = 0.4 * max(map(score, texts_by_tag.values()))
        expected = [
            text
            for texts in texts_by_tag.values()
            if score(texts) >= threshold
            for text in texts
        ]
        assert main_text(page).split("\n") == expected


def test_decodes_entities_and_normalizes_whitespace():
    page = """<article><P title="a>b">A&amp;B&nbsp;&#233;&#x41; <b>bo</b>ld
        \t<a href=x>link</a><br>1 < 2
        <script>document.write("</p><p>no")</script><style>p{}</style><br> <br>&lt;p&gt; &amp;lt;"""
    assert main_text(page) == "A&B éA bold link 1 < 2\n<p> &lt;"


def test_extracts_article_blocks_from_sample_data(spark, sample_dir):
    results = index_by_id(page_texts(spark, sample_dir), "page_id")
    for page in input_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(results[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000
    rows = [
        (1, None, 7),
        (1, "", 7),
        (None, "bare", 7),
        (2, f"<nav>{MENU}", 7),
        (3, long_page, 7),
    ]
    schema = "page_id long, html string, text int"
    actual = [
        row["text"]
        for row in to_dicts(extract_main_text(create_df(spark, rows, schema)))
    ]
    assert actual == ["", "", "bare", "", "\n".join([FIRST_PARAGRAPH] * 30_000)]
    assert extract_main_text(create_df(spark, [], schema)).isEmpty()


HTML_FRAGMENTS = "< > </ p div li td a h1 br svg script <p> <li> <td> </p>".split()
HTML_FRAGMENTS += "<!-- --> = \" ' / &# 9 ; x".split()


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "]), max_size=30).map("".join))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(page):
    assert all(
        line and line == " ".join(line.split()) for line in main_text(page).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "<a b='", '<a b="x', "<!--", "</i>", "9", "<li><ul>"]
)
def test_runs_in_linear_time_on_adversarial_markup(unit):
    start_time = time.process_time()
    main_text("&#" + unit * 30_000)
    assert time.process_time() - start_time < 5


def test_runs_in_linear_time_on_deeply_nested_list_items():
    start_time = time.process_time()
    main_text("<li><ul>" + "<b>" * 30_000 + "<li></li>" * 30_000)
    assert time.process_time() - start_time < 5
