"""The main text of web pages, chosen node by node with gradient-boosted trees.

The classifier sees each node of the page's tree by its kind, attribute words,
depth, siblings and the density of its subtree. Its odds are decoded from the
top down, so that nothing is kept inside a dropped part of the page. It is
trained on common page layouts filled with texts of the pages themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import table
from .dom import Page, decode
from .layouts import Layouts

SAMPLE_PAGES = 100  # whose texts fill the training pages
TRAINING_PAGES = 500
TREES = 20
TREE_DEPTH = 5


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays, to score many nodes at once; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def odds(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, children, value in zip(self.feature, self.threshold, self.children, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = children[at, (x[rows, feature[at]] > threshold[at]).astype(np.int64)]
            total += value[at]
        return 2 * total


def _arrays(model) -> Trees:
    """The trees of a fitted Spark model."""
    size = 2 ** (TREE_DEPTH + 1)
    shape = (len(model.trees), size)
    feature, threshold, value = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    children = np.zeros((*shape, 2), np.int64)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        free, open_nodes = 1, [(0, tree._call_java("rootNode"))]
        while open_nodes:
            i, node = open_nodes.pop()
            children[t, i] = i
            if node.getClass().getSimpleName() == "LeafNode":
                value[t, i] = weight * node.prediction()
                continue
            feature[t, i], threshold[t, i] = node.split().featureIndex(), node.split().threshold()
            children[t, i] = free, free + 1
            open_nodes += [(free, node.leftChild()), (free + 1, node.rightChild())]
            free += 2
    return Trees(feature, threshold, children, value, TREE_DEPTH)


def train(pages: DataFrame, html: str = "html", seed: int = 7) -> Trees:
    """Trees fitted on ``TRAINING_PAGES`` laid-out pages with the texts of ``SAMPLE_PAGES`` pages."""
    spark = pages.sparkSession
    sample = (pages.select(F.col(f"`{html}`").alias("html")).where("html is not null")
              .orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES).collect())
    pool = [t for row in sample for t in Page(row["html"]).texts if t]
    layouts = Layouts(pool, seed)
    rows = []
    for _ in range(TRAINING_PAGES):
        page = Page(layouts.page())
        rows += [(float(y), x) for y, x in zip(page.labels(), page.features().tolist())]
    nodes = (spark.createDataFrame(rows, "label double, x array<double>").coalesce(4)
             .select("label", array_to_vector("x").alias("features")).cache())
    try:
        return _arrays(GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed,
                                     cacheNodeIds=False).fit(nodes))
    finally:
        nodes.unpersist()


def main_blocks(source: str, trees: Trees) -> list[str]:
    """The text blocks of a page's article, in page order."""
    page = Page(source)
    kept = decode(page.parent, trees.odds(page.features()))
    return [t for t, k in zip(page.texts, kept) if k and t]


def extract_text(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """``pages`` without the HTML and with ``text``: the article's blocks, one a line.

    Null and empty pages have an empty text. White space in a block becomes one space.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("_html")
            texts = ["\n".join(main_blocks(page.as_py() or "", shared.value)) for page in batch.column(at)]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, "text"])

    rest = pages.drop(html, "text")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return (pages.select(*[F.col(f"`{c}`") for c in rest.columns], F.col(f"`{html}`").alias("_html"))
            .mapInArrow(extract, f"{kind}{', ' if kind else ''}text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
