"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projections
on a random direction.  Vectors close to a split go to both sides (spill), so
that close pairs seldom part, and a pair that one tree parts meets in another.
Vectors are compared exactly within leaves; each leaf returns link counts and
connected vectors, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_copies import connected_rows
from tidemark.llm.shared import share, shared_value
from tidemark.llm.storage import connected_components, store
from tidemark.sources.tables import read_table

LEAST_COSINE = 0.98
TREES = 4
LEAF_ROWS = 512
SAMPLE_ROWS = 8192
SPILL = 0.9  # share of the expected projected distance of the farthest linked pair


class Tree:
    """Directions and thresholds; ``leaves`` gives the leaves of each vector."""

    def __init__(self, sample: np.ndarray, rows: int, margin: float, rng: np.random.Generator, leaf_rows: int):
        self.margin, self.splits, self.count = margin, {}, 0
        waiting = [(1, np.arange(len(sample)))]
        while waiting:
            node, members = waiting.pop()
            if len(members) * rows <= leaf_rows * len(sample) or len(members) < 4:
                continue
            direction = rng.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            places = sample[members] @ direction
            middle = float(np.median(places))
            left, right = members[places < middle], members[places >= middle]
            if len(left) and len(right):
                self.splits[node] = (direction, middle)
                waiting += [(2 * node, left), (2 * node + 1, right)]

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        waiting = [(1, np.arange(len(vectors)))]
        while waiting:
            node, members = waiting.pop()
            if node not in self.splits:
                yield node, members
            elif len(members):
                direction, middle = self.splits[node]
                places = vectors[members] @ direction
                waiting += [(2 * node, members[places < middle + self.margin]),
                            (2 * node + 1, members[places >= middle - self.margin])]


def unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_leaf(vectors: np.ndarray, copies: np.ndarray, parts: np.ndarray, earlier: list[np.ndarray],
                 least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier leaf counts, and the first vector each is connected with.

    If the vectors come from two parts of a large leaf, only pairs across
    them are compared.
    """
    linked = vectors @ vectors.T >= least_cosine
    if len(np.unique(parts)) > 1:
        linked &= parts[:, None] != parts[None, :]
    np.fill_diagonal(linked, False)
    leaves, columns = np.unique(np.concatenate(earlier), return_inverse=True)
    seen = np.zeros((len(vectors), len(leaves)), np.float32)
    seen[np.repeat(np.arange(len(vectors)), [len(e) for e in earlier]), columns] = 1
    fresh = linked & (seen @ seen.T == 0)
    return fresh @ copies, connected_rows(linked)


def find_close_vectors(table: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                       least_cosine: float = LEAST_COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                       sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for every row: the number
    of other vectors linked directly, the smallest id reachable by links, and
    whether that is the row's own.  Every link returned is exact; a link can
    be missed only if all ``trees`` part its vectors.  The trees are fitted on
    ``sample_rows`` vectors; all vectors are compared.

    Vectors that are null, empty, zero or hold null or non-finite values, and
    those without a label, link with nothing; neither do vectors of different
    lengths.  A repeated row counts as a vector of its own.
    """
    spark = table.sparkSession
    given = table.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), F.col(label).alias("label"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))

    # Equal vectors: one stands for all of them.
    classes = store(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    shapes = classes.groupBy(F.size("vector").alias("dimensions"), "label").count().groupBy("dimensions").agg(
        F.max("count").alias("rows")).collect()
    found = None
    for dimensions, rows in shapes:
        part = classes.where(F.size("vector") == dimensions)
        sample = part.orderBy(F.xxhash64("first"), "first").limit(sample_rows).select("vector").toArrow()
        sample = unit_vectors(sample.column("vector").combine_chunks(), dimensions)
        rng = np.random.default_rng(seed)
        margin = SPILL * np.sqrt((2 - 2 * least_cosine) / dimensions)
        forest = [Tree(sample, rows, margin, rng, leaf_rows) for _ in range(trees)]
        links = compare_in_leaves(part, forest, dimensions, least_cosine, leaf_rows)
        found = links if found is None else found.union(links)
    if found is None:
        found = spark.createDataFrame([], "id long, links long, first long")
    found = store(found, "links")

    copies = usable.join(classes.where("copies > 1").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "first", "copies"),
        (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v"))).select("id", "first", "copies")
    copies = store(copies.groupBy("id").agg(F.min("first").alias("first"), F.sum(F.col("copies") - 1).alias("equal")), "copies")
    components = connected_components(found.select("id", "first").union(copies.select("id", "first")), "id", "first")
    links = store(found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links")), "links")
    return (given.select("id").join(copies, "id", "left")
            .withColumn("stands", F.coalesce("first", "id")).join(links, F.col("stands") == F.col("linked"), "left")
            .join(components, "id", "left")
            .select(F.col("id").alias("vec_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("equal", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept")))


def compare_in_leaves(classes: DataFrame, forest: list[Tree], dimensions: int, least_cosine: float, leaf_rows: int) -> DataFrame:
    """``id, links, first`` for vectors with links, once for each leaf that finds some."""
    shared = share(classes.sparkSession, forest)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = unit_vectors(batch.column(1), dimensions)
                codes: list[list[int]] = [[] for _ in range(len(vectors))]
                for number, tree in enumerate(shared_value(shared)):
                    for node, members in tree.leaves(vectors):
                        for i in members:
                            codes[i].append(node * len(shared_value(shared)) + number)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(sorted, codes), pa.list_(pa.int64()))], ["id", "leaves"])

    placed = store(classes.select("first", "vector").mapInArrow(leaves, "first long, leaves array<long>"), "leaves")
    rows = classes.join(placed, "first").withColumn("leaf", F.explode("leaves"))
    large = store(rows.groupBy("label", "leaf").count().where(F.col("count") > 2 * leaf_rows).select(
        F.col("label").alias("l"), F.col("leaf").alias("n"), F.ceil(F.col("count") / leaf_rows).cast("int").alias("parts")), "large")
    rows = (rows.join(large, (F.col("label") == F.col("l")) & (F.col("leaf") == F.col("n")), "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = rows.select("first", "vector", "copies", "part", "leaf",
                         F.filter("leaves", lambda x: x < F.col("leaf")).alias("earlier"),
                         F.struct("label", "leaf", F.least("part", "other").alias("low"),
                                  F.greatest("part", "other").alias("high")).alias("block"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("first").to_numpy()
        links, to = compare_leaf(
            unit_vectors(table.column("vector").combine_chunks(), dimensions), table.column("copies").to_numpy(),
            table.column("part").to_numpy(), [np.array(e, np.int64) for e in table.column("earlier").to_pylist()], least_cosine)
        some = (links > 0) | (to != np.arange(len(ids)))
        return pa.table({"id": ids[some], "links": links[some], "first": ids[to[some]]})

    return blocks.groupBy("block").applyInArrow(compare, "id long, links long, first long")


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return find_close_vectors(read_table(spark, data_dir, "embeddings"))
