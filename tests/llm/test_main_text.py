"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pytest

from tests.builders import make_dataframe
from tests.llm.corpus import random_text, with_conflicting_columns
from tractweave.llm import jobs
from tractweave.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from tractweave.llm.markup import LINK_WORDS, WORDS, tokenize

ARTICLE_HTML = "<h1>Title</h1><p>One two three four five six seven.</p><p>Eight nine ten eleven.</p>"
ARTICLE_TEXT = "Title\n\nOne two three four five six seven.\n\nEight nine ten eleven."
BOILERPLATE_HTML = "<p>" + "chatter " * 60 + "</p>"
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  plain\ntext": "just plain text",
    "<nav><a href=/>Home</a></nav><article></article><footer>Small print here</footer>": "",
    '<ul><li><a href="/a">Only</a><li><a href="/b">links</a></ul>': "",
    f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}</article><div>{BOILERPLATE_HTML}</div></main>": ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section id="comments"><article>{BOILERPLATE_HTML}</article></section><form>Name</form></article>': ARTICLE_TEXT,
    f'<div class="cookie-notice">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_HTML}</div><aside>{BOILERPLATE_HTML}</aside>': ARTICLE_TEXT,
    f'<div><a href="/">Home</a> <a href="/x">News</a></div><div>{ARTICLE_HTML}</div><div>© Someone</div>': ARTICLE_TEXT,
    f'<body class="sidebar-left"><form><div class="has-sidebar">{ARTICLE_HTML}</div><nav>Menu</nav></form>': ARTICLE_TEXT,
    f"<nav><a href=/>never closed</a><article>{ARTICLE_HTML}</article>": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}</div><div><article><p>A teaser</p></article></div>": ARTICLE_TEXT,
    '<article><header><h1>T</h1></header><p>a</p><div class="ad">Buy now</div><p hidden>x<p>b</article>': "T\n\na\n\nb",
    '<main><p><a href="?a>b">Link</a> un<b>bro</b>ken<br>line<!-- <p>no --></p><ul><li>x<li>y</ul>': (
        "Link unbroken line\n\nx\n\ny"
    ),
    "<ARTICLE><P>1 < 2 &amp;lt; &eacute;&nbsp;&#x1F600; &#"
    + "9" * 5000
    + ";": "1 < 2 &lt; é 😀 �",
    '<title>No</title><p>Words<script>"</p>"</script> stay<style>p{}</style></p><script>cut short': "Words stay",
    '<main><h2 id="related">A</h2><p>b <svg><text>no</svg><x-y>c</x-y><pre><i class="comment">d': "A\n\nb c\n\nd",
    "<div>same length one</div><div>same length two</div>": "same length one",
    "<article>" + "<div><b>deep " * 20_000: "\n\n".join(["deep"] * 20_000),
}


def pages(spark, html_docs):
    return make_dataframe(
        spark, list(enumerate(html_docs)), "page_id long, html string"
    )


def texts(df):
    return [row.text for row in df.orderBy("page_id").collect()]


def test_max_sum_subarray_matches_brute_force():
    rng = random.Random(13)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 12))]
        total, start, stop = max_sum_subarray(scores)
        assert (
            total
            == sum(scores[start:stop])
            == max(sum(scores[a:b]) for a in range(13) for b in range(13))
        )


@pytest.mark.parametrize("is_fitted", [False, True])
def test_extracts_expected_text_from_example_pages(spark, data_root, is_fitted):
    sample_df = jobs.read_table(spark, str(data_root / "sf0.01"), "pages")
    weights = fit_weights(label_by_markup(sample_df)) if is_fitted else TokenWeights()
    assert texts(
        extract_main_text(pages(spark, EXPECTED_TEXT_BY_HTML), weights)
    ) == list(EXPECTED_TEXT_BY_HTML.values())
    for token in tokenize("".join(list(EXPECTED_TEXT_BY_HTML)[3:14])):
        assert (
            weights.score(token) >= 0
            if token.kind in (WORDS, LINK_WORDS)
            else weights.score(token) < 0
        )


@pytest.mark.parametrize("is_fitted", [False, True])
def test_extracts_full_story_split_across_article_elements(spark, data_root, is_fitted):
    rng = random.Random(15)
    stories = [
        [random_text(rng, n_words) for n_words in word_counts]
        for word_counts in [(100, 90), (90, 100), (40, 200, 30)]
    ]
    html_docs = [
        "".join(f"<article><p>{part}</p></article>\n" for part in story)
        for story in stories
    ]
    html_docs = [
        f"<main>{story_html}<article><p>A teaser</p></article></main><div>Small print</div>"
        for story_html in html_docs
    ]
    sample_df = jobs.read_table(spark, str(data_root / "sf0.01"), "pages")
    weights = fit_weights(label_by_markup(sample_df)) if is_fitted else TokenWeights()
    assert texts(extract_main_text(pages(spark, html_docs), weights)) == list(
        map("\n\n".join, stories)
    )


def test_fit_weights_learns_layout_without_semantic_markup(spark):
    rng, labelled_pages = random.Random(14), []
    for _ in range(120):
        paragraphs = [
            random_text(rng, rng.randint(3, 40)) for _ in range(rng.randint(3, 6))
        ]
        story_html = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
        page_html = f"<table><tr><td>{random_text(rng, 4)}</td><td>{story_html}</td><td>{random_text(rng, 5)}"
        labelled_pages.append((page_html, "\n\n".join(paragraphs)))
    weights = fit_weights(
        make_dataframe(
            spark,
            [*labelled_pages[:80], (None, "x"), ("x", None)],
            "html string, main_text string",
        )
    )
    html_docs, expected = map(list, zip(*labelled_pages[80:]))
    assert texts(extract_main_text(pages(spark, html_docs), weights)) == expected
    assert not set(texts(extract_main_text(pages(spark, html_docs)))) & set(expected)


def test_handles_duplicate_pages_conflicting_columns_and_empty_input(spark):
    assert texts(
        extract_main_text(
            with_conflicting_columns(
                pages(spark, [ARTICLE_HTML, ARTICLE_HTML]), "text main_text"
            )
        )
    ) == [ARTICLE_TEXT, ARTICLE_TEXT]
    assert fit_weights(label_by_markup(pages(spark, []))) == TokenWeights()
    assert texts(extract_main_text(pages(spark, []))) == []


def test_job_extracts_articles_from_sample_data(spark, data_root):
    sf_dir, expected = str(data_root / "sf0.1"), []
    for row in jobs.read_table(spark, sf_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((row.page_id, row.url, text, len(text)))
    assert sorted(jobs.page_texts(spark, sf_dir).collect()) == sorted(expected)
