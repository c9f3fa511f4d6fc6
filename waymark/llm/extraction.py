"""Main text extraction from web pages, using a graphical model over their DOM trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from waymark.llm import tree_model
from waymark.llm.batches import map_texts
from waymark.llm.dom import parse_page
from waymark.llm.page_features import build_page_forest
from waymark.llm.rows import sanitize_text

MAX_LABELLED_PAGES = 2_000
MAX_LABELLED_PAGE_BYTES = 256 << 10


@dataclass(frozen=True)
class Extractor:
    """A main text extractor holding the weights of a trained `tree_model`."""

    weights: np.ndarray

    @classmethod
    def fit(cls, labelled: Sequence[tuple[str, str]]) -> "Extractor":
        """Train on (HTML, main text) pairs. A block is content if it matches a main text line."""
        if not labelled:
            raise ValueError("there are no labelled pages to train on")
        pages = [parse_page(markup) for markup, _ in labelled]
        content_lines = [
            {" ".join(line.split()) for line in text.split("\n")}
            for _, text in labelled
        ]
        is_content = [
            bool(node.text) and node.text in lines
            for page, lines in zip(pages, content_lines)
            for node in page.nodes
        ]
        forest = build_page_forest(pages)
        states = tree_model.node_states(forest, np.array(is_content))
        return cls(tree_model.fit_weights(forest, states))

    def extract(self, markups: Sequence[str]) -> tuple[list[str], list[float]]:
        """Return each page's main text and the mean probability of its predicted block labels."""
        pages = list(map(parse_page, markups))
        edge_marginals = tree_model.edge_marginals(
            self.weights, build_page_forest(pages)
        )
        marginals = iter(edge_marginals[:, tree_model.CONTENT].sum(axis=0).tolist())
        texts, confidences = [], []
        for page in pages:
            blocks = [node.text for node in page.nodes]
            scored_blocks = list(compress(zip(blocks, marginals), blocks))
            texts.append(
                "\n".join(text for text, marginal in scored_blocks if marginal > 0.5)
            )
            expected_errors = sum(
                min(marginal, 1 - marginal) for _, marginal in scored_blocks
            )
            confidences.append(1 - expected_errors / max(len(scored_blocks), 1))
        return texts, confidences


def fit_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_LABELLED_PAGES,
    max_page_bytes: int = MAX_LABELLED_PAGE_BYTES,
) -> Extractor:
    """Train an extractor on a DataFrame with `html` and `main_text` columns.

    At most `max_pages` rows of up to `max_page_bytes` each are sampled by hash. Nulls are treated
    as empty strings.
    """
    pairs = labelled.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    eligible = pairs.where(
        octet_length("html") + octet_length("main_text") <= max_page_bytes
    )
    return Extractor.fit(
        eligible.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    )


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return `page_id`, `url`, `text` and `confidence` for each (page_id, url, html) row.

    `text` contains the blocks with a content probability strictly above 0.5, one per line in
    document order. Scripts, styles, form controls and hidden elements are always excluded. A null
    or empty page yields an empty string. Pages are parsed in full regardless of length or depth.
    Null ids, null URLs and duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """

    def extract_batch(markups: pa.Array) -> tuple[list[str], list[float]]:
        return extractor.extract(markups.to_pylist())

    markups = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return map_texts(markups, extract_batch, "text string, confidence double")
