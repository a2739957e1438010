"""Tests for main-text extraction, using synthetic HTML pages."""

import time
from itertools import product
from random import Random

import pytest

from airledger.llm.extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from airledger.llm.frames import read_table
from airledger.llm.min_cut import min_cut_source_set
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import generate_text, table, add_conflicting_columns

TITLE = "Rain & the river"
ARTICLE_PARAGRAPHS = [
    generate_text(1, 70),
    "Yes.",
    generate_text(2, 40),
    "© 2020 The author. All rights reserved.",
    generate_text(3, 25),
]
HEAD_HTML = "<head><title>Rain &amp; the river | Site</title><style>p{}</style><script>if (a<b) x='</p>'</script></head>"
H1_HTML = "<h1>Rain &amp; the river</h1>"
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
USER_COMMENTS = [generate_text(10 + n, 90) for n in range(4)]
UNLABELED_COMMENTS_HTML = "".join(
    f"<div class=k2><div>guest</div><p>{comment}</p></div>" for comment in USER_COMMENTS
)
SECTION_OPEN_TAG = "<div class='text with-ads'>"
COOKIE_NOTICE = "We use cookies to improve your experience."

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS_HTML}</header><main><article><header>{H1_HTML}</header>{BODY_HTML}
        <aside><p>{generate_text(4)}</p></aside><section id="comments"><article><p>{USER_COMMENTS[0]}</p></article></section>
        </article><form><p>{generate_text(5)}</p><button>Go</button></form></main><footer><p>{generate_text(6)}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div id=topNav>{LINKS_HTML}</div><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="wrap with-sidebar"><div class="post"><div class="post-header">{H1_HTML}</div><div>{BODY_HTML}
        <div class="ad_slot">{generate_text(7, 20)}</div></div></div><div class="sidebar">{generate_text(8, 30)}</div></div>""",
    "no names": f"""<div class=a1><div>{LINKS_HTML}</div><div>{COOKIE_NOTICE}</div><div class=b7><div class=c3>{H1_HTML}{BODY_HTML}</div>
        <div class=d4>{UNLABELED_COMMENTS_HTML}</div></div><div><p>{generate_text(9, 50)}</p></div><div>{generate_text(6, 12)}</div></div>""",
    "headed comments": f"<div>{H1_HTML}<div>{BODY_HTML}</div><div><h3>4 Comments</h3><p>{'<p>'.join(USER_COMMENTS)}</div></div>",
    "bare comments": f"<main>{H1_HTML}{BODY_HTML}<div>{UNLABELED_COMMENTS_HTML}</div></main>",
    "headline far away": f"<div>{H1_HTML}</div><div>{LINKS_HTML}</div><div class=z>{BODY_HTML}</div><div><p>{generate_text(9, 60)}</div>",
    "sections": f"<div>{H1_HTML}{SECTION_OPEN_TAG}{BODY_HTML.replace('<p>©', f'</div>{SECTION_OPEN_TAG}<p>©')}</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{H1_HTML}{'<p>'.join(ARTICLE_PARAGRAPHS)}<tr><td colspan=2>{generate_text(6, 12)}</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{H1_HTML}{'<br> <br/>'.join(ARTICLE_PARAGRAPHS)}</div><div>{generate_text(6, 12)}</div>",
    "form around all": f"<form><nav>{LINKS_HTML}</nav><div>{H1_HTML}{BODY_HTML}{LINKS_HTML}</div></form>",
    "hidden parts": f"""<article>{H1_HTML}<!-- <p>old</p> -->{BODY_HTML}<p hidden>{generate_text(4)}<div style="display: none">x.</div>
        <noscript><p>Enable scripts.</p></noscript><svg><text>7</text></svg></article>""",
}


def extract_texts(
    spark, pages: list, classifier: BlockClassifier = BlockClassifier()
) -> list[str]:
    pages_df = add_conflicting_columns(
        table(spark, "page_id long, html string, text string", list(enumerate(pages)))
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df, classifier), "page_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def layout_results(spark, data_root):
    trained_classifier = fit_block_classifier(
        read_table(spark, data_root / "sf0.01", "pages")
    )
    assert trained_classifier != BlockClassifier()
    pages = [HEAD_HTML + layout for layout in PAGE_LAYOUTS.values()]
    return dict(
        zip(
            PAGE_LAYOUTS,
            zip(
                extract_texts(spark, pages),
                extract_texts(spark, pages, trained_classifier),
            ),
        )
    )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_default_and_trained_classifiers_extract_only_the_article(
    layout_results, layout
):
    assert [text.split("\n") for text in layout_results[layout]] == [
        [TITLE, *ARTICLE_PARAGRAPHS]
    ] * 2


def test_decodes_entities_and_normalizes_whitespace(spark):
    page = "<article><P title='a>b'> x&lt;y \n\t<b>bo</b>ld<br>a < b &#x263A;&eacute;"
    page += "<p><b>open<p>to <a href=u>a</a> map"
    assert extract_texts(spark, [page]) == ["x<y bold a < b ☺é\nopen\nto a map"]


def test_edge_case_pages(spark):
    long_page = "<article>" + "<div>" * 3_000 + "<p>One more line." * 20_000
    pages = [
        None,
        "",
        "<",
        "<nav>Home</nav>",
        "<script>never closed",
        f"<main>&#{'9' * 5_000};",
        long_page,
        long_page,
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "<",
        "",
        "",
        "�",
        *["\n".join(["One more line."] * 20_000)] * 2,
    ]
    assert extract_texts(spark, []) == []
    assert fit_block_classifier(table(spark, "html string", [])) == BlockClassifier()


def test_deep_nesting_with_many_articles_and_long_title_run_in_linear_time(spark):
    many_articles_page = (
        "<article></article>" * 100_000 + "<div>" * 100_000 + H1_HTML + BODY_HTML
    )
    long_title_page = (
        f"<title>{'ab ' * 500_000}</title><article>{H1_HTML}{BODY_HTML}</article>"
        + "<h2><a href=u>abc</a></h2>" * 50_000
    )
    start_time = time.monotonic()
    assert [
        text.split("\n")
        for text in extract_texts(spark, [many_articles_page, long_title_page])
    ] == [[TITLE, *ARTICLE_PARAGRAPHS]] * 2
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_returns_smallest_minimum_cost_source_set(seed):
    rng = Random(seed)
    node_weights = [rng.randint(-6, 6) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(1, 4)) for _ in range(10)]

    def cost(labels: tuple) -> tuple:
        unary_cost = sum(
            abs(weight)
            for weight, in_source_set in zip(node_weights, labels)
            if in_source_set != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=8), key=cost)
    assert min_cut_source_set(node_weights, edges) == {
        node for node in range(8) if best_labels[node]
    }
