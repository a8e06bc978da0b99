import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakrisk.llm.dom import parse_html
from peakrisk.llm.dom_features import NodeBatch
from peakrisk.llm.extraction import (
    extract_text,
    fit_extractor,
    main_texts,
    build_training_pages,
)
from peakrisk.llm.layouts import compose_page
from tests.llm.corpus import collect_sorted_by_id, prose, with_clashes
from tests.llm.pages import ARTICLE, PAGES


def pages(spark, htmls):
    return spark.createDataFrame(list(enumerate(htmls)), "page_id bigint, html string")


@pytest.fixture(scope="module")
def model(spark):
    simple_html = "<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Some words.</p></article>"
    return fit_extractor(
        build_training_pages(pages(spark, [None, "", simple_html, simple_html]))
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_texts(model, pa.array([PAGES[layout]])).to_pylist() == [ARTICLE]


def test_precision_and_recall_on_held_out_synthetic_pages(model):
    htmls, articles = zip(*map(compose_page, range(10**6, 10**6 + 400)))
    predicted, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n")
        }
        for texts in (main_texts(model, pa.array(htmls)).to_pylist(), articles)
    )
    correct_chars, predicted_chars, expected_chars = (
        sum(len(block) for _, block in blocks)
        for blocks in (predicted & expected, predicted, expected)
    )
    assert (
        correct_chars / predicted_chars > 0.96 and correct_chars / expected_chars > 0.97
    )


def test_handles_edge_cases_and_very_long_pages(spark, model):
    paragraphs = [prose(seed, 1 + seed % 60) for seed in range(8000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><head><title>Only a title</title></head><!-- and a comment -->", ""),
        ("<nav><a href='/'>Home</a></nav><footer>All rights reserved.</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<p>fish &amp; chips</p>", "fish & chips"),
        ("<p>fish &amp; chips</p>", "fish & chips"),
        (
            "<article><p>Same.</p><aside>Not this.</aside><p>Same.</p></article>",
            "Same.\nSame.",
        ),
        ("<div>" * 30_000 + "Deep down.", "Deep down."),
        (
            "<article><p>{}</article><footer>End</footer>".format(
                "<p>".join(paragraphs)
            ),
            "\n".join(paragraphs),
        ),
    ]
    pages_df = with_clashes(pages(spark, [html for html, _ in cases])).withColumn(
        "text", F.lit(1)
    )
    assert collect_sorted_by_id(extract_text(pages_df, model), "text", "page_id") == [
        text for _, text in cases
    ]
    assert extract_text(pages(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&lt;i&gt; &#233;&#xE9;&eacute; &amp;amp; </p>",
            ["a bc <i> ééé &amp;"],
        ),
        ("a<br>b<hr>c<div>d</div>e</p>f", list("abcdef")),
        (
            "<ul><li>a<li><p>b<li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "a<script>'</p>'</script><style>p{}</style><noscript><p>x</noscript><template>y</template>b",
            ["ab"],
        ),
        (
            "<p hidden>x<p>a<span style='display:none'><span>y</span>z</span>b</div></span>",
            ["ab"],
        ),
        (f"1 < 2 &#{'9' * 5000}; <a href='>'>3", ["1 < 2 � 3"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(parse_html(html).texts.values()) == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            str.format,
            st.sampled_from(
                [
                    "<{}>",
                    "</{}>",
                    "<{}/>",
                    "<{} hidden>",
                    "<{} class=ad href>",
                    "<{}",
                    "<![{}",
                    "{} &#",
                ]
            ),
            st.sampled_from(
                "p div li td tr h1 a span br script svg button body article".split()
            ),
        ),
        max_size=25,
    ).map("".join)
)
def test_malformed_html_produces_valid_tree(html):
    nodes = parse_html(html).nodes
    assert nodes[0][-1] == len(nodes)
    assert all(
        parent < node_id < end <= nodes[parent][-1]
        for node_id, (parent, *_, end) in enumerate(nodes)
        if node_id
    )
    assert np.isfinite(NodeBatch([parse_html(html)]).features()).all()


def test_decoding_respects_tree_hierarchy():
    page = parse_html("<div><p>a</p><p>b</p></div><div><p>c</p><p>d</p></div>")

    def decode_text(*margins: float) -> str:
        is_content = NodeBatch([page]).decode(np.array(margins))
        return "".join(
            text for node_id, text in page.texts.items() if is_content[node_id]
        )

    # Margins are in node order: root, first div, a, b, second div, c, d.
    assert decode_text(5, 5, 5, 5, -5, 9, 9) == "ab"
    assert decode_text(5, 5, -6, -3, -5, 9, 9) == "b"
    assert decode_text(-5, 5, 5, 5, 5, 5, 5) == ""
