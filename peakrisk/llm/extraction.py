"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and top-down decoding.

The model estimates whether a node contains main text, given that its parent does. A menu or comment thread is therefore
classified once, as a whole subtree, at the level where its density, names and repetition are informative.
"""

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.llm.batches import to_list_array, batch_by_bytes, map_texts, sanitize_text
from peakrisk.llm.boosting import BoostedTrees, fit_trees
from peakrisk.llm.dom import NODE_FIELDS, NODE_FLAGS, Dom, parse_html
from peakrisk.llm.dom_features import NodeBatch
from peakrisk.llm.layouts import compose_page
from peakrisk.llm.sampling import sample_by_hash

_BATCH_BYTES = 1 << 20
_EXAMPLE_SCHEMA = "html string, text string"

_PLAIN_ARTICLE_FLAGS = {
    NODE_FLAGS[name]
    for name in ("text", "headline_tag", "heading_tag", "paragraph_tag", "quote_tag")
}
_SECTIONING_TAG_RE = re.compile(
    r"<(/?)(?:article|main|nav|aside|header|footer|section|div)\b[^<>]*>", re.IGNORECASE
)


def extract_text(
    pages: DataFrame, model: BoostedTrees, *, html: str = "html"
) -> DataFrame:
    """Add ``text``, the page's full article in document order, one block per line. Runs in one pass with no shuffle.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block. The text is
    empty if the HTML is null, has no visible text or has no article. Malformed markup is parsed on a best-effort basis.
    """
    return pages.withColumn(
        "text", map_texts(partial(main_texts, model), html, "string", _BATCH_BYTES)
    )


def main_texts(model: BoostedTrees, htmls: pa.Array) -> pa.Array:
    pages = [parse_html(html) for html in htmls.to_pylist()]
    nodes = NodeBatch(pages)
    keep_mask = nodes.decode(model.margins(nodes.features())).tolist()
    texts = (
        "\n".join(
            text for index, text in page.texts.items() if keep_mask[offset + index]
        )
        for page, offset in zip(pages, nodes.bounds.tolist())
    )
    return pa.array(texts, pa.string())


def fit_extractor(examples: DataFrame, *, max_nodes: int = 100_000) -> BoostedTrees:
    """Train on pages' ``html`` and main ``text`` (one block per line), sampling at most ``max_nodes`` nodes."""
    labelled = examples.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    nodes = labelled.mapInArrow(
        _label_nodes, "features array<float>, holds_main boolean"
    )
    sample = (
        nodes.orderBy(F.xxhash64("features", "holds_main")).limit(max_nodes).toArrow()
    )
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, NodeBatch([parse_html("")]).features().shape[1])
    )
    return fit_trees(
        features, sample["holds_main"].to_numpy(), trees=100, depth=6, feature_share=0.3
    )


def build_training_pages(
    pages: DataFrame,
    *,
    html: str = "html",
    max_sampled: int = 200,
    num_synthetic: int = 4000,
) -> DataFrame:
    """Build training examples for :func:`fit_extractor` when no labelled data is available.

    Up to ``max_sampled`` pages are sampled. Those with simple article markup are labelled automatically and included
    both with and without that markup. ``num_synthetic`` generated pages add the layouts that such pages lack.
    """
    sampled = sample_by_hash(
        pages.select(sanitize_text(html).alias("html")), "html", max_sampled
    )
    labelled = (
        sampled.distinct()
        .orderBy(F.xxhash64("html"))
        .limit(max_sampled)
        .mapInArrow(_auto_label_pages, _EXAMPLE_SCHEMA)
    )
    return labelled.union(
        pages.sparkSession.range(num_synthetic).mapInArrow(
            _generate_synthetic_examples, _EXAMPLE_SCHEMA
        )
    )


def _to_example_batch(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)],
        ["html", "text"],
    )


def _generate_synthetic_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _to_example_batch(
            [compose_page(seed) for seed in batch["id"].to_pylist()]
        )


def _auto_label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            (html, text)
            for html in batch["html"].to_pylist()
            if (text := _extract_plain_article(parse_html(html)))
        ]
        yield _to_example_batch(
            examples
            + [
                (_SECTIONING_TAG_RE.sub(r"<\1div>", html), text)
                for html, text in examples
            ]
        )


def _extract_plain_article(page: Dom) -> str:
    """Return the text of the page's only ``article`` if it is just a headline and paragraphs, else an empty string."""
    node_flags, ends = (
        [node[NODE_FIELDS.index(field)] for node in page.nodes]
        for field in ("marks", "end")
    )
    articles = [
        index
        for index, flags in enumerate(node_flags)
        if flags & NODE_FLAGS["article_tag"]
    ]
    if len(articles) != 1:
        return ""
    descendants = range(articles[0] + 1, ends[articles[0]])
    if (
        not {NODE_FLAGS["headline_tag"]}
        < {node_flags[index] for index in descendants}
        <= _PLAIN_ARTICLE_FLAGS
    ):
        return ""
    return "\n".join(text for index, text in page.texts.items() if index in descendants)


def _label_main_blocks(page: Dom, text: str) -> np.ndarray:
    """Flag main text blocks by sequence alignment with the lines of ``text``, since an ad may duplicate a line."""
    text_indices = list(page.texts)
    is_main = np.zeros(len(page.nodes), bool)
    for start, _, length in SequenceMatcher(
        None, list(page.texts.values()), text.split("\n")
    ).get_matching_blocks():
        is_main[text_indices[start : start + length]] = True
    return is_main


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = iter(batch["text"].to_pylist())
        for htmls in batch_by_bytes(batch["html"], _BATCH_BYTES):
            pages = [parse_html(html) for html in htmls.to_pylist()]
            features, labels = NodeBatch(pages).examples(
                np.concatenate(
                    [_label_main_blocks(page, next(texts)) for page in pages]
                )
            )
            feature_vectors = to_list_array(
                features.ravel(), np.arange(len(labels) + 1) * features.shape[1]
            )
            yield pa.record_batch({"features": feature_vectors, "holds_main": labels})
