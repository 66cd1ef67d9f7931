"""Test main-text extraction from HTML. The pages defined here are synthetic and not part of the training set."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, read_rows
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.html_blocks import COUNT_FEATURES, extract_text_blocks
from tonnecast.llm.html_examples import generate_example_pages
from tonnecast.llm.html_text import extract_main_text, fit_extractor
from tonnecast.session import create_local_dataframe

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 40)
BODY = f"<h1>A headline</h1><p>{FIRST}</p><p>Short.</p><h2 id='related-work'>More</h2><p>{SECOND}</p>"
ARTICLE = f"A headline {FIRST} Short. More {SECOND}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Contact</a></ul>"

LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}<section id=comments><article><p>{REMARK}</p>"
    f"</article></section></article></main><aside><p>{REMARK}</p></aside><footer>{REMARK}</footer>",
    f"<body class='has-sidebar'><div class='cookieBanner'><p>{REMARK}</p></div><div class='layout with-sidebar'>"
    f"<div class='entry-content'>{BODY}<div class='ad-slot'>{REMARK}</div></div><div id='sidebar'>{REMARK}</div></div>",
    f"<form id=page><div>{LINKS}</div><div>{BODY}</div><div>Copyright by the authors</div></form>",
    f"<div><p>We use cookies on this site. <a href='/ok'>Accept</a></p></div><div>{LINKS}</div><div>{BODY}</div>"
    f"<div><h3>Replies</h3><div><b>Kim</b><p>{REMARK}</p></div></div><div>{LINKS}All rights reserved</div>",
    f"<nav>{LINKS}</nav><div>{BODY.replace('<h1>', '<h1 class=post-title>')}</div><footer>{REMARK}</footer>",
    f"<table><tr><td>{LINKS}<td><div>{BODY}</div></tr></table><form><label>Mail</label><p>{REMARK}</p></form>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_extractor(generate_example_pages(spark))


def extract_texts(spark, tree, pages: list) -> list[str]:
    pages_df = create_local_dataframe(
        spark, enumerate(pages), "page_id long, html string"
    )
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS features")
    return [row.text for row in sorted(extract_main_text(pages_df, tree).collect())]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a<B>b</B>c<br>d\n\t e&nbsp;f<p>&lt;g&gt; &amp;amp; &#x1F600; 1 < 2",
            ["abc d e f", "<g> &amp; 😀 1 < 2"],
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p title='a > b'>1</div></p><p hidden>no<p style='display: none'>no<p>2<hr>3",
            ["1", "2", "3"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
        ("<p>cut <a href='", ["cut"]),
        ("<p>open<script>never closed", ["open"]),
    ],
)
def test_blocks_contain_visible_text(page, blocks):
    assert [text for text, *_ in extract_text_blocks(page)] == blocks


def test_computes_word_count_and_link_density():
    assert extract_text_blocks("<p>abc <a href=x>de f</a> <a name=x>gh</a>")[0][:3] == (
        "abc de f gh",
        4,
        3 / 8,
    )


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_handles_misleading_and_non_english_classes_and_ids(spark, tree):
    title = "<h1>A headline</h1>"
    content = BODY.partition("</h1>")[2]
    opening, ending = BODY.split("<h2")
    articles = [
        f"<article>{opening}<section id='legal-background'><h2{ending}</section></article>",
        f"<article>{opening}<section id='binary-search'><h2{ending}</section></article>",
        f"<article>{title}<div class='article-body share-enabled'>{content}</div></article>",
        f"<article class='post comments-open'>{BODY.replace('h1', 'h2')}</article>",
        f"<div class='content-sidebar-wrap'><article>{BODY.replace('h1', 'h2')}</article></div>",
        f"<main><header>{title}</header>{content}</main>",
        f"<article>{BODY}<div class='kommentare'><p>{REMARK}</p></div></article>",
    ]
    pages = articles + [
        f"<nav>{LINKS}</nav>{article}<footer>Small print</footer>"
        for article in articles
    ]
    assert extract_texts(spark, tree, pages) == [ARTICLE] * len(pages)


def test_handles_short_articles_and_long_comment_threads(spark, tree):
    intro = generate_text(4, 12)
    middle = generate_text(5, 18)
    ending = generate_text(6, 9)
    title = "<h1>A headline</h1>"
    content = f"<p>{intro}</p><p>{middle}</p><p>{ending}</p>"
    comments = f"<p>{REMARK}</p>" * 2
    articles = [
        title + content,
        f"<div class=entry-content>{title}{content}</div>",
        f"<main>{title}{content}</main><ol class=comment-list>{f'<li><b>Kim</b>{comments}' * 12}</ol>",
        f"<article><header>{title}<p>{intro}</p></header><div><p>{middle}</p><p>{ending}</p></div></article>",
        f"<article>{title}<p>{intro}</p><section id=social-impact><p>{middle}</p><p>{ending}</p></section></article>",
        f"<article>{title}<div><p>{intro}</p></div><blockquote><p>{middle}</p></blockquote><ul><li>{ending}</ul></article>",
        f"<article>{title}{content}<footer>Filed under news</footer></article><aside><article>{comments}</article></aside>",
        f"<div id=cookie-notice>{comments}</div><article>{title}{content}<form>{comments}</form></article>",
    ]
    pages = [
        f"<header><h1>Site</h1>{LINKS}</header>{article}<footer>{REMARK}</footer>"
        for article in articles
    ]
    assert extract_texts(spark, tree, pages) == [
        f"A headline {intro} {middle} {ending}"
    ] * len(pages)


def test_count_features_dominate_and_suffice_without_semantic_markup(spark, tree):
    assert tree.featureImportances.toArray()[: len(COUNT_FEATURES)].sum() > 0.75
    masked_html = F.regexp_replace("html", '(class|id)="[^"]*"', 'class="x7"')
    generic_html = F.regexp_replace(
        masked_html, "(</?)(article|main|nav|aside|header|footer|section|form)", "$1div"
    )
    pages = extract_main_text(
        generate_example_pages(spark, 200, first_seed=10_000).withColumn(
            "html", generic_html
        ),
        tree,
    )
    count_specs = [("text", "main"), ("text", "other"), ("main_text", "main")]
    true_pos, false_pos, n_relevant = pages.agg(
        *(F.sum(F.regexp_count(column, F.lit(word))) for column, word in count_specs)
    ).first()
    assert true_pos / n_relevant > 0.95 and true_pos / (true_pos + false_pos) > 0.95


def test_high_precision_and_recall_on_held_out_examples(spark, tree):
    pages = extract_main_text(
        generate_example_pages(spark, 200, first_seed=10_000), tree
    )
    count_specs = [("text", "main"), ("text", "other"), ("main_text", "main")]
    true_pos, false_pos, n_relevant = pages.agg(
        *(F.sum(F.regexp_count(column, F.lit(word))) for column, word in count_specs)
    ).first()
    assert true_pos / n_relevant > 0.98 and true_pos / (true_pos + false_pos) > 0.98


def test_handles_edge_cases_and_very_long_pages(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000
    nested_page = "<article>" + "<div><b>" * 20_000 + f"<p>{FIRST}" + "</i>" * 20_000
    pages = [
        None,
        "",
        "<",
        "<nav>only a menu</nav>",
        LAYOUTS[0],
        LAYOUTS[0],
        long_page,
        nested_page,
    ]
    actual = extract_texts(spark, tree, pages)
    assert actual == [
        "",
        "",
        "<",
        "",
        ARTICLE,
        ARTICLE,
        " ".join([FIRST] * 5000),
        FIRST,
    ]


def test_training_labels_determine_extracted_text(spark):
    expected = "Home About us Contact"
    rows = [(LAYOUTS[2], expected)] * 10 + [(None, ""), ("<p>x", None)]
    training_df = create_local_dataframe(spark, rows, "html string, main_text string")
    assert extract_texts(spark, fit_extractor(training_df), [LAYOUTS[2]]) == [expected]
    with pytest.raises(ValueError, match="no text"):
        fit_extractor(training_df.limit(0))


def test_query_extracts_article_from_each_page(spark, sample_data):
    expected = []
    for page in read_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_data), expected)
