"""Near-duplicate documents: an n-gram Jaccard join by signature trees.

Two documents are linked if the Jaccard similarity of their word shingles is
high enough, and what counts is which documents links connect. The join runs
in neighbourhoods: documents that agree in some group of min-hashes, directly
or through others, which all but surely holds for any two that are linked.

In a neighbourhood, documents are the leaves of a tree whose nodes hold the
combined bitmap and the range of sizes of the shingle sets below. The tree is
traversed against itself; two nodes are left alone if no two sets below them
can overlap enough, or if all their documents are connected already, so a
large group of copies takes about as many comparisons as it has documents. All
others end in exact comparisons. A neighbourhood too large for a task is dealt
into blocks, and each pair of blocks is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.bitmaps import bitmap_of, possibly_in
from trackpulse.llm.components import connected_components
from trackpulse.llm.shingles import mixed, shingle_sets
from trackpulse.llm.tables import documents, stored, texts

PERCENT = 80
MINIMA, GROUPED, GROUPS = 128, 5, 48
BITS = 4096             # of a bitmap
BLOCK = 4_000_000       # shingles of a neighbourhood that one task holds


class Node:
    """A tree of shingle sets, or one of them."""

    def __init__(self, children: tuple[Node, Node] | None = None, leaf: int = -1, shingles: np.ndarray | None = None):
        self.children, self.leaf, self.shingles, self.root = children, leaf, shingles, None
        if children:
            a, b = children
            self.bits, self.low, self.high = a.bits | b.bits, min(a.low, b.low), max(a.high, b.high)
            self.shared = max(a.shared, b.shared)
        else:
            marks = np.zeros(BITS, np.uint8)
            marks[shingles % np.uint64(BITS)] = 1
            self.bits = int.from_bytes(np.packbits(marks).tobytes())
            self.low = self.high = len(shingles)
            self.shared = len(shingles) - self.bits.bit_count()  # shingles that set no bit of their own

    def may_link(self, other: Node, percent: int) -> bool:
        """Whether a set below this node can reach the similarity with one below
        ``other``, by the largest overlap that sizes and bitmaps allow."""
        overlap = min((self.bits & other.bits).bit_count() + min(self.shared, other.shared), self.high, other.high)
        return overlap * (100 + percent) >= percent * (max(self.low, overlap) + max(other.low, overlap))


def tree(sets: list[np.ndarray]) -> Node:
    """Sets with the same least shingles become neighbours, then pairs of pairs."""
    nodes = [Node(leaf=i, shingles=s) for i, s in sorted(enumerate(sets), key=lambda x: x[1][:2].tolist())]
    while len(nodes) > 1:
        nodes = [Node((a, b)) for a, b in zip(nodes[::2], nodes[1::2])] + nodes[len(nodes) & ~1:]
    return nodes[0]


def links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect, none of them in vain."""
    parent = list(range(len(sets)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def root(node: Node) -> int | None:
        """The common root of all sets below ``node``, if there is one."""
        if node.root is None:
            if not node.children:
                node.root = node.leaf
            else:
                a, b = map(root, node.children)
                if a is None or a != b:
                    return None
                node.root = a
        return find(node.root)

    found, stack = [], [(whole := tree(sets), whole)]
    while stack:
        a, b = stack.pop()
        if (a.children or a is not b) and ((at := root(a)) is None or at != root(b)) and a.may_link(b, percent):
            if a is b:
                left, right = a.children
                stack += [(left, right), (left, left), (right, right)]
            elif a.children and (not b.children or a.high - a.low >= b.high - b.low):
                stack += [(child, b) for child in a.children]
            elif b.children:
                stack += [(a, child) for child in b.children]
            else:
                common = len(np.intersect1d(a.shingles, b.shingles, assume_unique=True))
                if 100 * common >= percent * (a.high + b.high - common):
                    parent[find(a.leaf)] = find(b.leaf)
                    found.append((a.leaf, b.leaf))
    return found


SIGNED = "doc_id long, text_hash long, n_shingles long, s1 long, s2 long, keys array<long>"


def signed(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, two hashes of the whole set, and
    keys, of which two documents share one if a group of min-hashes agrees."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    groups = np.array([rng.choice(MINIMA, GROUPED, replace=False) for _ in range(GROUPS)])
    weights = rng.integers(0, 1 << 63, (GROUPS, GROUPED), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                least = np.full(MINIMA, 0xFFFFFFFFFFFFFFFF, np.uint64)
                for at in range(0, len(shingles), 1 << 14):
                    least = np.minimum(least, (shingles[at:at + (1 << 14), None] * factors).min(axis=0))
                keys = mixed((mixed(least)[groups] * weights).sum(axis=1, dtype=np.uint64)) if len(shingles) else []
                whole = [int(mixed(shingles ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                rows.append((len(shingles), *whole, np.asarray(keys, np.uint64).astype(np.int64)))
            n, s1, s2, keys = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(s1, pa.int64()),
                 pa.array(s2, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "s1", "s2", "keys"])

    return with_hash(docs).mapInArrow(sign, SIGNED)


def with_hash(docs: DataFrame) -> DataFrame:
    return texts(docs).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def neighbourhoods(distinct: DataFrame) -> DataFrame:
    """``row`` and ``place``, the same for all rows that keys connect; rows
    without a neighbour are left out."""
    keyed = distinct.select("row", F.explode("keys").alias("key"))
    first = stored(keyed.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "shared-keys")
    edges = possibly_in(keyed, "key", bitmap_of(first, "key")).join(first.hint("merge"), "key").filter("row <> first").select(F.col("row").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("row"), F.col("component").alias("place"))


def linked_rows(docs: DataFrame, distinct: DataFrame, percent: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` between the rows of ``distinct`` that connect what
    all links connect."""
    placed = stored(neighbourhoods(distinct).join(distinct.drop("keys"), "row"), "neighbourhoods")
    blocks = placed.groupBy("place").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    dealt = (placed.join(blocks, "place")
             .withColumn("own", F.pmod(F.hash("row"), F.col("blocks")))
             .select("row", "doc_id", "text_hash", "place",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own")
             .select("row", "doc_id", "text_hash", "place", F.least("own", "other").alias("x"),
                     F.greatest("own", "other").alias("y")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("place", "x", "y", "row", "text")), strict=True)

        found = []
        for _, group in groupby(rows(), key=lambda r: r[:3]):
            members = {r[3]: r[4] for r in group}  # rows may repeat a document
            ids = list(members)
            found += [(ids[a], ids[b]) for a, b in links(list(shingle_sets(list(members.values()))), percent)]
            if len(found) > 10_000:
                yield pairs(found)
                found = []
        yield pairs(found)

    def pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    # Only texts that have a neighbour are sent. The join is a merge at every size:
    # the other side is small only if the table is.
    near = possibly_in(with_hash(docs), "text_hash", bitmap_of(placed, "text_hash"))
    return (near.join(dealt.hint("merge"), ["doc_id", "text_hash"]).select("place", "x", "y", "row", "text")
            .repartition("place", "x", "y").sortWithinPartitions("place", "x", "y", "row")
            .mapInArrow(join, "a long, b long"))


def find_near_copies(docs: DataFrame, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to, its own included), ``text_hash`` and
    ``kept``, true for one document of each component, that of the smallest id.

    Documents with equal sets are compared once. Texts without words are linked
    with nothing. A document without an id belongs to a component only if its
    set equals that of a document with one.
    """
    rows = stored(signed(docs).withColumn("row", F.monotonically_increasing_id()), "signed")
    same = ["n_shingles", "s1", "s2"]
    first = stored(rows.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                   .agg(F.min("row").alias("row")), "equal-sets")
    distinct = stored(first.join(rows.drop(*same), "row"), "distinct")
    components = connected_components(linked_rows(docs, distinct, percent, block))
    named = (first.join(components, F.col("row") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "row").alias("component")))
    member = stored(rows.drop("keys").join(named, same, "left"), "members")
    least = stored(member.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("keep")).filter("component is not null"), "least")
    return member.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash",
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return find_near_copies(documents(spark, folder))
