"""Connected components of links, in one task and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from botsift.session import checkpoint_root


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and links (a, b): the smallest node that each can reach."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            break
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    while (label[label] != label).any():
        label = label[label]
    return label


def reliable(frame: DataFrame) -> DataFrame:
    """The rows of a frame, computed once and kept in the shared checkpoint folder."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node.

    ``links`` has ``a`` > ``b``.  The large step moves the larger neighbours, the
    small step the smaller ones with the node itself.  The smallest neighbour is
    found before the join, so a node with many links is summed up where its links
    lie, and the join can be split.
    """
    if large:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        moved = links.select(F.col("b").alias("n"), F.col("a").alias("v")).join(least, "n").select(
            F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least.withColumnRenamed("a", "n"), F.col("a") == F.col("n"))
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) of 64-bit ids: (``node``, ``component``), the smallest id it can reach.

    Alternates large and small star steps until every node is linked to its
    component's smallest id alone.  Only nodes with a link to another node are
    returned; null ids are left out.  Each step is checkpointed to the shared
    folder, so a lost executor does not repeat earlier steps.
    """
    links = reliable(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = reliable(_star(_star(links, large=True), large=False))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            least = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                least.select("b", F.col("b").alias("component")))
        state = found
