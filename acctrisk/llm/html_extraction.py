"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block its log-odds of being content, which become the source and sink capacities.
Consecutive blocks and sibling blocks are connected by weighted edges that penalise differing labels. The minimum cut
therefore keeps a short line inside an article and drops a long sentence inside a menu.

Markup is a soft constraint. An element whose tag or name suggests boilerplate becomes an extra node with a finite
capacity to the sink, and keeping any of its blocks requires cutting that edge. Enough prose, together with its edges
to the article, can outweigh this penalty.

The classifier is weakly supervised and needs no manual labels. It trains on blocks with unambiguous markup and
generalises to pages without informative markup.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from acctrisk.llm.arrays import decode_strings, map_text_chunks
from acctrisk.llm.html_blocks import Block, Page
from acctrisk.llm.html_layout import HEADINGS, Layout, with_ancestors
from acctrisk.llm.html_markup import WEAK_PENALTY, LANDMARK_PENALTY
from acctrisk.llm.min_cut import Edge, min_cut_labels

# Prior weight of each block feature, used to initialise the fit. All features are small integers.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "length": 0.4,
    "links": -1.4,
    "ends_sentence": 0.6,
    "heading": 0.6,
    "in_core": 4.0,
}

# The log-odds that content markup adds to a block.
_CONTENT_ODDS = 4.0
# The costs of cutting between neighbours, between siblings, and between a title and its text.
_NEIGHBOUR_COST = 2.0
_SIBLING_COST = 0.5
_TITLE_COST = 8.0
_STEPS_PER_UNIT = 100
# Cap on the effective sample size (in blocks) relative to the prior, since pages from one site are highly correlated.
_EVIDENCE = 30


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000
) -> dict[str, float]:
    """Fit weights on a hash-based sample of about ``sample_pages`` pages. Return the prior if no blocks are labelled.

    Spark counts labelled blocks per feature combination. There are at most 800 groups, so they fit on the driver.
    """
    num_buckets = max(1, -(-pages.count() // sample_pages))
    sample = pages.filter(
        pmod(xxhash64("page_id", "url"), lit(num_buckets)) == 0
    ).select("html")

    def extract_examples(chunk: pa.RecordBatch):
        examples = [
            example
            for html in decode_strings(chunk["html"])
            for example in _labelled_blocks(Page(html))
        ]
        return [is_content for is_content, _ in examples], [
            features for _, features in examples
        ]

    blocks = map_text_chunks(
        sample, extract_examples, "is_content boolean, features array<int>", "html"
    )
    count_rows = sorted(blocks.groupBy("is_content", "features").count().collect())
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if count_rows:
        labels, features, counts = map(np.array, zip(*count_rows))
        sample_weights = _EVIDENCE * counts / max(counts.sum(), _EVIDENCE)
        # The second derivative of the logistic loss is at most 1/4, so these steps never overshoot.
        hessian_bound = features.T * sample_weights @ features / 4 + np.eye(len(prior))
        for _ in range(200):
            residuals = labels - 1 / (1 + np.exp(-features @ weights))
            weights = weights + np.linalg.solve(
                hessian_bound,
                features.T @ (sample_weights * residuals) + prior - weights,
            )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    If ``weights`` is omitted, the classifier is first fitted on ``pages``. Null, empty or boilerplate-only pages get
    an empty text. Every input row produces an output row, even with a null or duplicate id, and extra columns are
    ignored. Ties between equal-cost labellings are broken by keeping the fewest blocks. Pages are parsed in full
    regardless of length. Empty input produces an empty result. Only the training counts are shuffled.
    """
    weights = weights or fit_block_classifier(pages)
    weight_vector = np.array([weights[name] for name in PRIOR_WEIGHTS])

    def extract(chunk: pa.RecordBatch):
        return (
            chunk["page_id"],
            chunk["url"],
            [
                extract_page_text(html, weight_vector)
                for html in decode_strings(chunk["html"])
            ],
        )

    texts = map_text_chunks(
        pages.select("page_id", "url", "html"),
        extract,
        "page_id long, url string, text string",
        "html",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    page = Page(html)
    labels = min_cut_labels(*build_page_graph(page, weights))
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def build_page_graph(
    page: Page, weights: np.ndarray
) -> tuple[list[int], list[Edge], list[Edge]]:
    """Return a page's node scores, smoothness edges and dependency edges. Nodes are blocks, then penalised elements."""
    if not page.blocks:
        return [], [], []
    layout = Layout(page)
    elements = [block.element for block in page.blocks]
    markup_scores = [
        _CONTENT_ODDS * layout.is_content[element] - layout.block_cost[element]
        for element in elements
    ]
    scores = (
        np.array([_block_features(block, layout) for block in page.blocks]) @ weights
        + markup_scores
    ).tolist()

    # Each block and each penalised element depends on its nearest enclosing penalised element.
    nearest_penalty_node, dependencies = {None: None}, []
    for element in page.elements:
        nearest_penalty_node[element] = nearest_penalty_node[element.parent]
        if element in layout.doubts:
            dependencies.append((len(scores), nearest_penalty_node[element]))
            nearest_penalty_node[element] = len(scores)
            scores.append(-layout.doubts[element].once)
    dependencies += enumerate(map(nearest_penalty_node.get, elements))
    dependency_edges = (
        (node, penalty_node, -scores[penalty_node])
        for node, penalty_node in dependencies
        if penalty_node
    )
    smoothness_edges = *_neighbour_edges(page.blocks, layout), *_title_edge(
        page.blocks, layout
    )
    edges = (
        [(a, b, round(cost * _STEPS_PER_UNIT)) for a, b, cost in group]
        for group in (smoothness_edges, dependency_edges)
    )
    return [round(score * _STEPS_PER_UNIT) for score in scores], *edges


def _neighbour_edges(
    blocks: list[Block], layout: Layout
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to the previous sibling with the same markup signals.

    The cost of the edge to the previous block decreases with tree distance.
    """
    markup_signals = [
        (layout.is_content[block.element], layout.block_cost[block.element])
        for block in blocks
    ]
    last_sibling = {}
    for index, (block, signals) in enumerate(zip(blocks, markup_signals)):
        if index:
            yield index - 1, index, _NEIGHBOUR_COST / (
                max(block.distance, 2) + 4 * (signals != markup_signals[index - 1])
            )
        sibling_key = block.element.block().container, signals
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, _SIBLING_COST
        last_sibling[sibling_key] = index


def _title_edge(
    blocks: list[Block], layout: Layout
) -> Iterator[tuple[int, int, float]]:
    """Yield an edge between the first core block and the nearest preceding title. Its cost decreases with distance."""
    unpenalised = (
        index
        for index, block in enumerate(blocks)
        if not layout.block_cost[block.element]
    )
    first_index = next(
        (index for index in unpenalised if blocks[index].element in layout.core), 0
    )
    first_element = blocks[first_index].element.block()
    ancestors = with_ancestors([first_element])
    for index in reversed(range(first_index if first_element.tag != "h1" else 0)):
        title = blocks[index].element.block()
        # If the core starts with a subheading, the h1's container must enclose it. Any other h1 is the site name.
        if title.tag == "h1" and (
            first_element.tag not in HEADINGS or title.container in ancestors
        ):
            if layout.block_cost[title] < WEAK_PENALTY.per_block:
                yield index, first_index, _TITLE_COST / (1 + (first_index - index) / 8)
            return


def _labelled_blocks(page: Page) -> Iterator[tuple[bool, list[int]]]:
    """Yield ``(is_content, features)`` for each block with unambiguous markup."""
    layout = Layout(page)
    for block in page.blocks:
        if (
            layout.is_content[block.element]
            or layout.block_cost[block.element] >= LANDMARK_PENALTY.per_block
        ):
            yield layout.is_content[block.element], _block_features(block, layout)


def _block_features(block: Block, layout: Layout) -> list[int]:
    length_bucket = min((block.text.count(" ") + 1).bit_length(), 10)
    link_bucket = round(4 * block.link_share)
    flags = (
        block.ends_sentence,
        block.element.block().tag in HEADINGS,
        block.element in layout.core,
    )
    return [1, length_bucket, link_bucket, *map(int, flags)]
