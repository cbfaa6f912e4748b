"""Extract the main text of web pages with a minimum cut over a graph of text blocks.

A classifier scores each block with the log odds of being content, which sets the capacity of its source or sink
edge. Adjacent blocks and DOM siblings are connected by smoothness edges, with higher capacities for closer blocks.
A maximum flow then finds the minimum-cost labelling of the whole page.

The classifier uses shape features such as link density and text length. It is trained on blocks labelled by their
semantic markup, so it generalizes to pages built from plain `div` elements. Extraction requires no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode, xxhash64

from auditloom.llm.arrays import from_lists
from auditloom.llm.batches import apply_kernel, sanitized_text
from auditloom.llm.fitting import bounded_sample, fit_logistic
from auditloom.llm.html_blocks import HEADINGS, Block, Element, extract_blocks
from auditloom.storage import materialize_with_metrics

# Prior feature weights, in order: intercept, link density, log text length, ends with sentence punctuation,
# is a paragraph, is a heading, and is inside the element with the most non-link text.
SHAPE_PRIOR = (-4.0, -4.0, 0.4, 0.5, 1.0, 1.5, 2.5)

# In log odds: the clipping limit for the shape score, then the markup offsets for blocks inside content,
# blocks inside boilerplate, and unlabelled blocks on a page that has content markup.
MAX_SHAPE = 4.0
IN_CONTENT = 3.5
IN_BOILERPLATE = -12.0
BESIDE_CONTENT = -5.0

# Penalties for assigning different labels to adjacent siblings and to non-adjacent siblings.
ADJACENT_COST, SIBLING_COST = 2.0, 1.0
MAX_HOPS = 12

# Capacities are quantized to integer multiples of this value so that the flow computation is exact.
UNIT = 0.01


def _shape_features(blocks: list[Block]) -> np.ndarray:
    prose_lengths = Counter()
    for block in blocks:
        if block.element.cue >= 0:
            prose_lengths[block.element.parent] += len(block.text) * (
                1 - block.link_share
            )
    containment_cache = {
        None: False,
        max(prose_lengths, key=prose_lengths.get, default=None): True,
    }

    def is_in_main_container(element: Element | None) -> bool:
        path = []
        while element not in containment_cache:
            path.append(element)
            element = element.parent
        containment_cache.update(dict.fromkeys(path, containment_cache[element]))
        return containment_cache[element]

    def extract_features(block: Block) -> tuple:
        tag = block.element.tag
        log_length = math.log(len(block.text))
        ends_sentence = block.text[-1] in ".!?。"
        return (
            1,
            block.link_share,
            log_length,
            ends_sentence,
            tag == "p",
            tag in HEADINGS,
            is_in_main_container(block.element),
        )

    return np.array(list(map(extract_features, blocks)), float).reshape(
        -1, len(SHAPE_PRIOR)
    )


def _log_odds(blocks: list[Block], weights: np.ndarray) -> np.ndarray:
    cues = np.array([block.element.cue for block in blocks], int)
    markup_offsets = np.array(
        [IN_BOILERPLATE, BESIDE_CONTENT if (cues > 0).any() else 0, IN_CONTENT]
    )
    return (
        np.clip(_shape_features(blocks) @ weights, -MAX_SHAPE, MAX_SHAPE)
        + markup_offsets[cues + 1]
    )


def _tree_distance(left: Element, right: Element) -> int:
    """Return the distance between two elements in the DOM tree, capped at `MAX_HOPS`."""
    hops = 0
    while left is not right and hops < MAX_HOPS:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        hops += 1
    return hops


def _smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Connect adjacent and sibling blocks only if their markup cues match, so ads cannot penalize nearby content."""
    edges, last_child_index = [], {}
    for index, element in enumerate(block.element for block in blocks):
        if index and (previous := blocks[index - 1].element).cue == element.cue:
            proximity = (2 / max(_tree_distance(previous, element), 2)) ** 2
            edges.append((index - 1, index, round(ADJACENT_COST * proximity / UNIT)))
        if (
            sibling_index := last_child_index.get((element.parent, element.cue), index)
        ) < index - 1:
            edges.append((sibling_index, index, round(SIBLING_COST / UNIT)))
        last_child_index[element.parent, element.cue] = index
    return edges


def min_cut_source_side(
    terminal_capacities: list[int], edges: list[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest source side of a minimum cut, given undirected `(u, v, capacity)` edges.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. Each node's
    supply is routed along shortest augmenting paths. A node that cannot reach the sink will never reach it later,
    so it is permanently assigned to the source side.
    """
    supply = list(terminal_capacities)
    residual = [Counter() for _ in terminal_capacities]
    on_source_side = [False] * len(terminal_capacities)
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors = {start: None}
            queue = deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in predecessors:
                    on_source_side[node] = True
                break
            end, node, path = queue[0], queue[0], []
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _extract_page_text(html: str, weights: np.ndarray) -> str:
    blocks = extract_blocks(html)
    terminal_capacities = (
        np.rint(_log_odds(blocks, weights) / UNIT).astype(int).tolist()
    )
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, min_cut_source_side(terminal_capacities, _smoothness_edges(blocks))
        )
        if is_content
    )


def _extract_batch(weights: np.ndarray, pages: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_page_text(html, weights) for html in pages.to_pylist()], pa.string()
    )


def _extract_labeled_blocks(pages: pa.Array) -> pa.Array:
    """Return each page's markup-labelled blocks as `[label, *features]`, where label 1 means content."""

    def build_examples(blocks: list[Block]) -> list:
        block_features = zip(blocks, _shape_features(blocks).tolist())
        return [
            [float(block.element.cue > 0), *features]
            for block, features in block_features
            if block.element.cue
        ]

    return pa.array(
        [build_examples(extract_blocks(html)) for html in pages.to_pylist()],
        pa.list_(pa.list_(pa.float64())),
    )


def fit(
    pages: DataFrame,
    max_pages: int = 1_000,
    max_blocks: int = 50_000,
    html: str = "html",
) -> np.ndarray:
    """Fit the shape feature weights on at most `max_blocks` labelled blocks from at most `max_pages` pages.

    Return `SHAPE_PRIOR` unless the sample contains both content and boilerplate blocks.
    """
    sample_df = bounded_sample(
        pages.select(sanitized_text(html).alias("html")), max_pages, pages.count()
    )
    examples_col = apply_kernel(
        col("html"), lambda: _extract_labeled_blocks, "array<array<double>>"
    )
    page_examples_df = sample_df.select(
        xxhash64("html").alias("page"), examples_col.alias("marked")
    )
    blocks_df, metrics = materialize_with_metrics(
        page_examples_df.select("page", posexplode("marked")), rows=count("*")
    )
    examples = from_lists(
        bounded_sample(blocks_df, max_blocks, metrics["rows"]).toArrow()["col"]
    )[0]
    examples = examples.to_numpy().reshape(-1, 1 + len(SHAPE_PRIOR))
    prior = np.array(SHAPE_PRIOR)
    return (
        fit_logistic(examples[:, 1:], examples[:, 0], prior)
        if len(np.unique(examples[:, 0])) == 2
        else prior
    )


def extract_main_text(
    pages: DataFrame, weights=SHAPE_PRIOR, html: str = "html"
) -> DataFrame:
    """Add a `text` column containing all of the page's content blocks in document order, one per line.

    Character references are decoded, and whitespace within a block, including `br`, collapses to a single space.
    Malformed HTML is parsed on a best-effort basis. Null pages, empty pages and pages without content yield an empty
    string. A block is dropped if both labels have equal cost. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns are preserved, but an existing `text` is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_kernel(
            sanitized_text(html),
            lambda: partial(_extract_batch, np.array(weights)),
            "string",
        ),
    )
