"""Extract the main text of web pages using a graphical model over their DOM trees (see ``content_model``)."""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from binderlake.llm.arrays import to_list_array
from binderlake.llm.content_model import predict_content_marginals, fit_weights
from binderlake.llm.dom import Kind, parse_pages
from binderlake.llm.frames import apply_in_blocks, to_valid_utf8


def train_content_model(labelled_df: DataFrame, max_pages: int = 2_000) -> np.ndarray:
    """Fit the model weights on at most ``max_pages`` rows of ``html, main_text``, sampled by hash.

    A block is labelled as content if it matches a line of ``main_text``. Rows with nulls are ignored, and
    ``ValueError`` is raised if no rows remain. ``layouts.generate_pages`` provides initial training data.
    """
    sample_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    sample = sample_df.select(
        to_valid_utf8("html"), to_valid_utf8("main_text")
    ).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from.")
    forest = parse_pages(html for html, _ in sample)
    content_lines = [
        {" ".join(line.split()) for line in main_text.split("\n")}
        for _, main_text in sample
    ]
    leaves = zip(forest.page[forest.kind == Kind.TEXT], forest.leaf_texts)
    return fit_weights(
        forest, np.array([text in content_lines[page] for page, text in leaves], bool)
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with every block of ``html`` whose content probability exceeds 0.5, one per line.

    Character references are decoded, and whitespace within a block, including a single ``<br>``, collapses
    to one space. Pages that are null, empty or have no article yield an empty string. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    return pages.withColumn(
        "text",
        apply_in_blocks(partial(main_texts, weights), to_valid_utf8("html"), "string"),
    )


def main_texts(weights: np.ndarray, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in an Arrow array."""
    forest = parse_pages(pages.to_pylist())
    is_leaf = forest.kind == Kind.TEXT
    is_content = predict_content_marginals(forest, weights)[is_leaf] > 0.5
    offsets = np.searchsorted(
        forest.page[is_leaf][is_content], np.arange(len(pages) + 1)
    )
    return pc.binary_join(
        to_list_array(
            pa.array(compress(forest.leaf_texts, is_content), pa.string()), offsets
        ),
        "\n",
    )
