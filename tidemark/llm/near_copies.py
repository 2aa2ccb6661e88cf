"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Similar sets differ in few elements for their size.  Each set is dealt into
groups by hash and every group is reduced to the XOR of its elements.  One
differing element changes one group, so a similar pair agrees in all groups
but a known number (pigeonhole); it also agrees in one of the first groups by
any common order.  Those groups are the join keys, per band of set sizes:
groups of several elements that are rare in the corpus come first, because
unrelated documents hardly share them.

Documents that share a key are candidates.  A bit sketch of each whole set
(the parity of the elements in each of its places) decides about them: the
Hamming distance of two sketches never exceeds the symmetric difference of the
sets, so pairs further apart than similar sets can be are dropped.  Only then
are candidates gathered into clusters, outside which no similar pair exists.
The sets of a cluster are compared exactly.

No step forms all pairs of a large group.  Its documents are first compared
with a few of them; those that become linked that way need no comparison with
each other.  The others are compared with all, in bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import share, shared_value
from tidemark.llm.storage import connected_components, select_rows, store
from tidemark.llm.text_bytes import WordHasher, mix, text_chunks
from tidemark.sources.tables import read_table

GRAM_WORDS = 3
SIMILAR_PERCENT = 90
BAND_GROWTH = 1.4
SPARE_GROUPS = 1.5
LEAST_GROUPS = 64
CENTRES = 8
COMPARED_AT_ONCE = 8192
GRAM_PLACES = 1 << 21
PLACES_IN_ROW = 1 << 16
COMMON_IN = 700
REMEMBERED_SETS = 1 << 18


def gram_sets(texts: pa.Array, words_per_gram: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one gram, one without words has none."""
    hasher = WordHasher(lower=True)
    for row, end, data, offsets in text_chunks(texts):
        words = hasher.words(data, offsets)
        for i in range(end - row):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            length = min(words_per_gram, len(own))
            grams = np.zeros(len(own) - length + 1 if length else 0, np.uint64)
            for k in range(length):
                grams = mix(grams + own[k:k + len(grams)] + np.uint64(k + 1))
            yield np.unique(grams)


def gram_places(grams: np.ndarray) -> np.ndarray:
    """The place of each gram in a table of ``GRAM_PLACES`` counts."""
    return (grams >> np.uint64(65 - GRAM_PLACES.bit_length())).astype(np.int64)


@dataclass(frozen=True)
class BlockSize:
    """How many sets are compared at once, and how many elements they may have together."""

    documents: int
    elements: int


TEXTS_AT_ONCE = BlockSize(128, 1 << 20)
SKETCHES_AT_ONCE = BlockSize(1024, 1 << 25)


@dataclass(frozen=True)
class Band:
    """A range of set sizes that is joined on its own: similar pairs whose smaller set is in it.

    ``differences`` bounds their symmetric difference.
    """

    number: int
    first_size: int
    differences: int

    @property
    def groups(self) -> int:
        return max(LEAST_GROUPS, math.ceil(SPARE_GROUPS * (self.differences + 1)))


class ParitySketcher:
    """Join keys of sets: some groups for each band in which a similar set could be.

    ``common`` tells for each place of :func:`gram_places` whether many
    documents have grams there.  It decides which groups are joined, not which
    pairs are found.
    """

    def __init__(self, percent: int, common: np.ndarray):
        self.percent, self.common = percent, common
        self.bands: list[Band] = []
        self.limits: dict[int, np.ndarray] = {}

    def band(self, size: int) -> Band:
        """The band of a set size; bands grow by ``BAND_GROWTH`` and are made as needed."""
        while not self.bands or self._end(self.bands[-1]) <= size:
            first = self._end(self.bands[-1]) if self.bands else 1
            largest = self._end(Band(0, first, 0)) - 1
            # union <= smaller / share, so the difference is at most (1 - share) * smaller / share
            self.bands.append(Band(len(self.bands), first, largest * (100 - self.percent) // self.percent))
        return next(b for b in reversed(self.bands) if b.first_size <= size)

    def _end(self, band: Band) -> int:
        return max(band.first_size + 1, 100 // max(1, 100 - self.percent) - 1, math.ceil(band.first_size * BAND_GROWTH))

    def keys(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return np.zeros(0, np.uint64)
        smallest = -(-len(grams) * self.percent // 100)
        rare = 1 - self.common[gram_places(grams)].astype(np.int64)
        elements = mix(grams + np.uint64(99))
        bands = self.bands[self.band(smallest).number:self.band(len(grams)).number + 1]
        # Without a difference similar sets are equal, and need no join.
        return np.concatenate([np.zeros(0, np.uint64), *[self._keys(grams, elements, rare, b) for b in bands if b.differences]])

    def _keys(self, grams: np.ndarray, elements: np.ndarray, rare: np.ndarray, band: Band) -> np.ndarray:
        groups = band.groups
        if groups not in self.limits:
            self.limits[groups] = np.array([-(-(i << 32) // groups) << 32 for i in range(groups)], np.uint64)
        starts = np.searchsorted(grams, self.limits[groups])
        filled = np.diff(starts, append=len(grams)) > 0
        parity, order = np.zeros(groups, np.uint64), np.zeros(groups, np.int64)
        parity[filled] = np.bitwise_xor.reduceat(elements, starts[filled])
        order[filled] = -1 - np.add.reduceat(rare, starts[filled]).clip(max=3)
        keys = mix(parity + mix(np.arange(groups, dtype=np.uint64) + np.uint64(band.number << 40)))
        # Groups on which two sets agree have the same place in the order of both.  At most
        # ``differences`` others precede the first of them.
        return keys[np.lexsort((keys, order))[:band.differences + 1]]


def bit_sketch(grams: np.ndarray) -> np.ndarray:
    """The parity of the elements in each of 2 to 4 times as many places as there are elements, 64 to a word."""
    places = max(64, 1 << (2 * len(grams) - 1).bit_length())
    own = (mix(grams + np.uint64(5)) & np.uint64(places - 1)).astype(np.int64)
    return np.packbits((np.bincount(own, minlength=places) & 1).astype(np.uint8)).view(np.uint64)


def fold(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches as they would be with fewer places; the last axis becomes ``words`` long."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def within_reach(distance: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of the given sizes can be similar if they differ in ``distance`` elements or more."""
    return (distance * (100 + percent) <= (100 - percent) * (one + other)) & (
        100 * np.minimum(one, other) >= percent * np.maximum(one, other))


def sketch_links(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose sketches allow them to be similar."""
    words = np.array([len(s) for s in sketches])
    links = np.zeros((len(sizes), len(sizes)), bool)
    for width in np.unique(words):
        own = np.flatnonzero(words == width)
        others = np.flatnonzero((words >= width) & (sizes * percent <= 100 * sizes[own].max()))
        folded = np.stack([fold(sketches[i], width) for i in others])
        for i in own:
            distance = np.bitwise_count(folded ^ sketches[i]).sum(1, dtype=np.int64)
            links[i, others] = within_reach(distance, sizes[i], sizes[others], percent)
    return links | links.T


def sketch_sets(docs: DataFrame, words_per_gram: int) -> DataFrame:
    """``id, n_shingles, one, other`` (a 128-bit digest of the set) and its ``sketch``, for every row of ``id, text``.

    Further rows, those with a ``part``, count the documents that have grams in
    each place: one row per task and ``PLACES_IN_ROW`` places.
    """
    names = ["id", "n_shingles", "one", "other", "sketch", "part", "having"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(GRAM_PLACES, np.uint32)
        for batch in batches:
            sizes, ones, others, sketches = [], [], [], []
            for grams in gram_sets(batch.column(1), words_per_gram):
                sizes.append(len(grams))
                ones.append(np.add.reduce(mix(grams + np.uint64(7))))
                others.append(np.bitwise_xor.reduce(mix(grams + np.uint64(8))))
                sketches.append(bit_sketch(grams).tobytes() if len(grams) else None)
                having[gram_places(grams)] += 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(ones, np.uint64).view(np.int64)), pa.array(np.array(others, np.uint64).view(np.int64)),
                pa.array(sketches, pa.binary()), pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
        if having.any():
            counts = [c.astype(np.min_scalar_type(c.max())).tobytes() for c in having.reshape(-1, PLACES_IN_ROW)]
            yield pa.RecordBatch.from_arrays([
                *[pa.nulls(len(counts), pa.int64())] * 4, pa.nulls(len(counts), pa.binary()),
                pa.array(range(len(counts)), pa.int32()), pa.array(counts, pa.binary())], names)

    return docs.mapInArrow(sketch, "id long, n_shingles long, one long, other long, sketch binary, part int, having binary")


def common_places(counts: DataFrame, least: float) -> np.ndarray:
    """Whether at least ``least`` documents have grams in a place, for every place; ``counts`` has ``part, having``."""
    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(PLACES_IN_ROW, np.int64)
        for having in rows.column("having"):
            own = having.as_buffer()
            total += np.frombuffer(own, f"u{own.size // PLACES_IN_ROW}")
        return pa.table({"part": rows.column("part")[:1], "common": pa.array([(total >= least).tobytes()], pa.binary())})

    common = np.zeros((GRAM_PLACES // PLACES_IN_ROW, PLACES_IN_ROW), bool)
    for part, own in counts.groupBy("part").applyInArrow(add, "part int, common binary").collect():
        common[part] = np.frombuffer(own, bool)
    return common.ravel()


def join_keys(docs: DataFrame, words_per_gram: int, percent: int, common: Broadcast) -> DataFrame:
    """``key, node``: the join keys of every text; ``node`` is the first half of its set's digest.

    A task sends equal sets once, so large groups of copies are small here.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher, seen = ParitySketcher(percent, shared_value(common)), set()
        for batch in batches:
            found, nodes = [], []
            for grams in gram_sets(batch.column(1), words_per_gram):
                node = np.add.reduce(mix(grams + np.uint64(7)))
                if node not in seen:
                    if len(seen) >= REMEMBERED_SETS:
                        seen.clear()
                    seen.add(node)
                    found.append(sketcher.keys(grams))
                    nodes.append(np.full(len(found[-1]), node, np.uint64))
                if len(found) >= 1024:
                    yield rows(found, nodes)
            if found:
                yield rows(found, nodes)

    def rows(found: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(np.concatenate(part).view(np.int64)) for part in (found, nodes)]
        found.clear()
        nodes.clear()
        return pa.RecordBatch.from_arrays(columns, ["key", "node"])

    return docs.mapInArrow(keys, "key long, node long")


def connected_rows(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    roots = np.full(len(links), -1)
    for row in range(len(links)):
        if roots[row] < 0:
            reached, front = np.zeros(len(links), bool), np.zeros(len(links), bool)
            front[row] = True
            while front.any():
                reached |= front
                front = links[front].any(0) & ~reached
            roots[reached] = row
    return roots


def set_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of similar sets."""
    sizes = np.array([len(s) for s in sets])
    grams, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(np.bincount(columns, minlength=len(grams)) > 1)
    place = np.full(len(grams), -1)
    place[shared] = np.arange(len(shared))
    columns = place[columns]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, len(shared), COMPARED_AT_ONCE):
        part = slice(*np.searchsorted(columns, [first, first + COMPARED_AT_ONCE]))
        holds = np.zeros((len(sets), min(COMPARED_AT_ONCE, len(shared) - first)), np.float32)
        holds[rows[part], columns[part] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def link_blocks(rows: DataFrame, links: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``id, first``: for the rows (``block, id, ...``) of each block, the connected ids by a matrix of links."""
    def compare(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block)
        ids, roots = table.column("id").to_numpy(), np.arange(len(table))
        if len(table) > 1:
            roots = connected_rows(links(table))
        linked = ids != ids[roots]
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["id", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[0].column(0)[0].as_py() != blocks[start]:
                    yield compare(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield compare(held)

    # A stated number of partitions stays as it is, however small the rows are for the time they take.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(run, "id long, first long")


def blocks_needed(size: BlockSize) -> Column:
    """Blocks for the rows of a group, by their number and their ``n_shingles``."""
    return F.ceil(F.greatest(F.count("*") / size.documents, F.sum("n_shingles") / size.elements)).cast("int")


def comparison_blocks(members: DataFrame, percent: int, size: BlockSize) -> DataFrame:
    """``block, id``: the blocks in which the members (``id, cluster, n_shingles, open``) of clusters are compared.

    A cluster that fits a block is one.  A larger one is cut by set size, so
    that only sizes that can be similar meet, and then by hash; every two cuts
    that can hold a similar pair form a block.  Members that are not ``open``
    are linked with each other already and meet only open ones.
    """
    level = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9).cast("int")
    members = members.select("id", "cluster", "open", "n_shingles", level.alias("level"))
    large = members.groupBy("cluster").agg(blocks_needed(size).alias("blocks")).where("blocks > 1")
    large = store(large.select(F.col("cluster").alias("of")), "large")
    in_large = F.col("cluster") == F.col("of")
    small = members.join(large, in_large, "left_anti").select(F.xxhash64("cluster").alias("block"), "id")
    members = store(members.join(large, in_large, "left_semi"), "members")

    # Sizes of a similar pair lie in the same or in neighbouring levels.
    half = BlockSize(size.documents // 2, size.elements // 2)
    parts = store(members.groupBy("cluster", "open", "level").agg(blocks_needed(half).alias("parts")), "parts")
    near = parts.select("cluster", F.explode(F.array(*[F.col("level") + d for d in (-1, 0, 1)])).alias("level"),
                        F.struct(F.col("open"), F.col("level"), F.col("parts")).alias("near"))
    meets = store(parts.join(near, ["cluster", "level"]).where("open or near.open"), "meets")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    here = F.struct("open", "level", own.alias("part"))
    there = F.struct(F.col("near.open").alias("open"), F.col("near.level").alias("level"), F.col("other_part").alias("part"))
    cut = members.join(meets, ["cluster", "open", "level"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("near.parts") - 1)).alias("other_part"))
    return small.union(cut.select(F.xxhash64("cluster", F.least(here, there), F.greatest(here, there)).alias("block"), "id"))


def candidate_clusters(nodes: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """``id, component, weight`` of the nodes that share keys and whose sketches allow them to be similar.

    ``nodes`` has ``node, n_shingles, sketch``.  Every similar pair is in one
    component.  ``weight`` tells how much a node shares with others.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            distance = np.zeros(len(sizes), np.int64)
            for i, (one, other) in enumerate(zip(batch.column(4), batch.column(5))):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                words = min(len(one), len(other))
                distance[i] = np.bitwise_count(fold(one, words) ^ fold(other, words)).sum(dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(within_reach(distance, sizes, others, percent))) for c in batch.columns[:2]], ["id", "first"])

    # One shuffle of the keys leaves those of several documents.
    by_key = Window.partitionBy("key").orderBy("node")
    shared = store(keys.select("key", "node", F.min("node").over(by_key).alias("first")).where("node != first").distinct(), "shared")
    shared = shared.select("key", "node").union(shared.select("key", "first").distinct())
    # The centres of a key are the documents that share most; most others with the key are similar to one of them.
    sizes = shared.groupBy("key").agg(F.count("*").alias("size"))
    weights = store(shared.join(sizes.hint("merge"), "key").groupBy("node").agg(F.sum("size").alias("weight")), "weights")
    by_weight = Window.partitionBy("key").orderBy(F.desc("weight"), "node")
    centres = store(shared.join(weights.hint("merge"), "node").withColumn("rank", F.row_number().over(by_weight))
                    .where(f"rank <= {CENTRES}").select("key", F.col("node").alias("first"), "rank"), "centres")
    ends = [nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
            for name in ("node", "first")]
    pairs = shared.join(centres.hint("merge"), "key").where("node != first").select("node", "first").distinct()
    pairs = pairs.join(ends[0].hint("merge"), "node").join(ends[1].hint("merge"), "first")
    links = store(pairs.select("node", "first", "node_size", "first_size", "node_sketch", "first_sketch")
                  .mapInArrow(near, "id long, first long"), "links")
    found = connected_components(links, "id", "first")

    # Documents not linked with the first centre may still be similar to others with the same key.
    roots = [found.select(F.col("id").alias(name), F.col("component").alias(f"{name}_root")) for name in ("node", "first")]
    shared = shared.join(centres.where("rank = 1").drop("rank").hint("merge"), "key").where("node != first")
    rows = (shared.join(roots[0], "node", "left").join(roots[1], "first", "left")
            .select("node", "first", (F.coalesce("node_root", "node") != F.coalesce("first_root", "first")).alias("open")))
    # Keys with the same first centre are compared together, as they have mostly the same documents.
    members = store(rows.select(F.col("node").alias("id"), F.col("first").alias("cluster"), "open").distinct()
                    .join(nodes.select(F.col("node").alias("id"), "n_shingles").hint("merge"), "id"), "members")
    unsettled = members.groupBy("cluster").agg(F.count("*").alias("members"), F.max("open").alias("open")).where("members > 1 and open")
    members = members.join(unsettled.select("cluster").hint("merge"), "cluster")
    blocks = comparison_blocks(members, percent, SKETCHES_AT_ONCE).join(nodes.withColumnRenamed("node", "id").hint("merge"), "id")

    def compare(table: pa.Table) -> np.ndarray:
        sketches = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("sketch")]
        return sketch_links(table.column("n_shingles").to_numpy(), sketches, percent)

    more = link_blocks(blocks.select("block", "id", "n_shingles", "sketch"), compare)
    found = connected_components(found.union(more), "id", "component")
    found = found.union(found.select(F.col("component").alias("id"), "component").distinct())
    return found.join(weights.withColumnRenamed("node", "id").hint("merge"), "id")


def find_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     words_per_gram: int = GRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Components of documents linked by similar n-gram sets.

    Returns ``doc_id, n_shingles, component_id`` for every row.  Two documents
    link when the intersection of their sets is at least ``percent`` percent
    of the union; ``component_id`` is the smallest id reachable by links.
    Words are runs without ASCII white space, A-Z lower-cased.  A text of
    fewer words than a gram is one gram; null texts and texts without words
    have empty sets and link with nothing.  Rows that share an id count as one
    document with the links of all of them; rows without an id link with
    nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = store(sketch_sets(texts, words_per_gram), "sets")
    sets = sketched.where("part is null").drop("part", "having")
    usable = sets.where("n_shingles > 0 and id is not null")
    texts = texts.where("text is not null and id is not null")

    # Equal sets: the document with the smallest id stands for all of them from here on.
    classes = store(usable.groupBy("one", "other", "n_shingles").agg(
        F.min("id").alias("first"), F.first("sketch").alias("sketch"), F.count("*").alias("rows")), "classes")
    several = classes.where("rows > 1").select(F.col("one").alias("a"), F.col("other").alias("b"), F.col("n_shingles").alias("n"), "first")
    copies = store(usable.select("id", "one", "other", "n_shingles").join(
        several, (F.col("one") == F.col("a")) & (F.col("other") == F.col("b")) & (F.col("n_shingles") == F.col("n")))
        .where("id != first").select("id", "first"), "copies")

    # Common are grams that one document in COMMON_IN has; places that unrelated grams fill are not.
    documents, grams = sets.agg(F.count("n_shingles"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    least = max(3, documents / COMMON_IN, 4 * grams / GRAM_PLACES)
    common = share(spark, common_places(sketched.where("part is not null").select("part", "having"), least))
    keys = join_keys(texts, words_per_gram, percent, common)
    clusters = candidate_clusters(classes.select(F.col("one").alias("node"), "n_shingles", "sketch"), keys, percent)
    clusters = clusters.select(F.col("id").alias("one"), F.col("component").alias("cluster"), "weight")
    members = store(classes.join(clusters.hint("merge"), "one").groupBy(F.col("first").alias("id"), "cluster").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("weight").alias("weight")), "members")

    def compare(table: pa.Table) -> np.ndarray:
        return set_links(list(gram_sets(table.column("text").combine_chunks(), words_per_gram)), percent)

    def exact(blocks: DataFrame) -> DataFrame:
        return store(link_blocks(blocks.join(texts.hint("merge"), "id").select("block", "id", "text"), compare), "links")

    # First everyone in a cluster meets its centres, a bounded number at a time.
    by_weight = Window.partitionBy("cluster").orderBy(F.desc("weight"), "id")
    heads = store(members.withColumn("rank", F.row_number().over(by_weight)).where(f"rank <= {CENTRES}")
                  .select("cluster", F.col("id").alias("head"), "rank"), "heads")
    parts = store(members.groupBy("cluster").agg(blocks_needed(TEXTS_AT_ONCE).alias("parts")), "parts")
    rows = members.join(parts.hint("merge"), "cluster")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = heads.join(parts.hint("merge"), "cluster").select(
        "cluster", F.col("head").alias("id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    first = rows.select("cluster", "id", part.alias("part")).union(every.select("cluster", "id", "part")).distinct()
    links = exact(first.select(F.xxhash64("cluster", "part").alias("block"), "id"))
    rows = rows.join(heads.where("rank = 1").drop("rank").hint("merge"), "cluster")

    # In clusters of several parts, those not linked with the first centre yet meet all others.
    roots = connected_components(links, "id", "first")
    joined = (rows.where("parts > 1").join(roots.select("id", F.col("component").alias("root")), "id", "left")
              .join(roots.select(F.col("id").alias("head"), F.col("component").alias("head_root")), "head", "left")
              .withColumn("open", F.coalesce("root", "id") != F.coalesce("head_root", "head")))
    joined = store(joined.select("id", "cluster", "n_shingles", "open"), "joined")
    left = joined.where("open").select("cluster").distinct()
    more = exact(comparison_blocks(joined.join(left, "cluster", "left_semi"), percent, TEXTS_AT_ONCE))

    found = connected_components(roots.union(more).union(copies), "id", "component").withColumnRenamed("id", "linked")
    return (sets.select(F.col("id").alias("doc_id"), "n_shingles")
            .join(found, F.col("doc_id") == F.col("linked"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with all their columns, but of linked documents only the one with the smallest id."""
    found = find_near_copies(docs, doc_id=doc_id, **options)
    dropped = store(found.where("component_id < doc_id").select("doc_id").distinct(), "dropped")
    return select_rows(docs, doc_id, dropped, "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents``."""
    return find_near_copies(read_table(spark, data_dir, "documents"))
