"""Removal of passages that an earlier document has, by suffix arrays.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. To compare only what may be equal, every string is assigned
to its anchor, the 24 bytes in it with the least hash: equal strings have equal
anchors. Hashes of anchors and of the bytes around them are exchanged first. Most
anchors prove to occur in one document only, and at most others an earlier
document has the same bytes around, which settles them. Only where these bytes
differ are they dealt out by anchor, once of each kind, and each shard sorts them
with a suffix array; equal strings end up side by side.

Shards hold a limited number of bytes. When the strings of one anchor fill
several, the first of each kind go on to the next shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.shingles import mixed, portions
from trackpulse.llm.suffix_arrays import changes, packed, suffix_array
from trackpulse.llm.tables import documents, texts

LENGTH = 50             # bytes of a string that counts
ANCHOR = 24             # bytes of an anchor
WINDOW = LENGTH - ANCHOR + 1
FOR_BIN = 32 << 20      # bytes of text whose anchors are compared in one task
SHARD = 2 << 20         # bytes of a suffix array
PLACE = np.uint64(0xFFFF)


def least(values: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` values in a row."""
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, hash of all strings it stands for, and first and last
    start of these. Texts shorter than such a string have none."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    words = packed(np.frombuffer(text, np.uint8))[:len(text) - 7]
    hashes = mixed(words[:-16] * np.uint64(0x9E3779B97F4A7C15) + mixed(words[8:-8] + mixed(words[16:])))
    # The last bits give the place, so that the least value also says where it is.
    marked = (hashes & ~PLACE) | (np.arange(len(hashes), dtype=np.uint64) & PLACE)
    chosen = least(marked, WINDOW)
    first = np.flatnonzero(changes(chosen))
    last = np.append(first[1:], len(chosen)) - 1
    around = (last - first).astype(np.uint64)
    for k in range(0, LENGTH + WINDOW - 1, 8):
        around = mixed(around + words[np.minimum(first + k, last + LENGTH - 8)])
    return (chosen[first] >> np.uint64(16)).astype(np.int64), (around >> np.uint64(16)).astype(np.int64), first, last


def keys(hashes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """One even number for an anchor and the bytes around it."""
    return (hashes << 16 ^ around) & ~1


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit numbers, all first bytes first, as
    those of ids compress well."""
    return values.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def from_planes(blobs: pd.Series, width: int) -> np.ndarray:
    out = []
    for blob in blobs:
        planes = np.zeros((len(blob) // width, 8), np.uint8)
        planes[:, :width] = np.frombuffer(blob, np.uint8).reshape(width, -1).T
        out.append(planes.view(np.int64).ravel())
    return np.concatenate(out)


def dealt(to: np.ndarray, *columns: tuple[np.ndarray, int]) -> list[list]:
    """``columns`` of numbers, given with their widths, cut by the receiver
    ``to``: the receivers, and the planes of each column for them."""
    order = np.argsort(to, kind="stable")
    first = np.flatnonzero(changes(to[order]))
    bounds = list(zip(first, np.append(first[1:], len(order))))
    return [to[order][first].tolist(),
            *([to_planes(values[order[i:j]], width) for i, j in bounds] for values, width in columns)]


def shared_anchors(docs: DataFrame, bins: int) -> DataFrame:
    """``doc_id`` and ``shared``, keys (of 8 bytes each) of its anchors that other
    documents have too. A key is made odd where a smaller id has the same bytes
    around the anchor; even keys are those whose bytes are still to be compared."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, coded = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in portions(coded, FOR_BIN // 4):
                found = []
                for text in coded[a:b]:
                    hashes, around, _, _ = anchors(text.encode())
                    once = np.unique(keys(hashes, around), return_index=True)[1]
                    found.append((hashes[once], around[once]))
                owner = np.repeat(np.array(ids[a:b], np.int64), [len(f[0]) for f in found])
                hashes, around = (np.concatenate(f) for f in zip(*found))
                columns = dealt(hashes % bins, (hashes, 6), (around, 6), (owner, 8))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    names=["bin", "hashes", "around", "ids"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes, around, ids = (from_planes(group[c], width) for c, width in (("hashes", 6), ("around", 6), ("ids", 8)))
        order = np.lexsort((ids, around, hashes))
        hashes, around, ids = hashes[order], around[order], ids[order]
        first = np.flatnonzero(changes(hashes))
        kind = changes(hashes) | changes(around)
        several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        several &= np.add.reduceat(kind, first, dtype=int) > 1
        settled = ids[kind][np.cumsum(kind) - 1] < ids
        held = settled | np.repeat(several, np.diff(np.append(first, len(ids))))
        ids, shared = ids[held], (keys(hashes, around) | settled)[held]
        return pd.DataFrame(dict(zip(("part", "ids", "shared"), dealt(
            (mixed(ids.view(np.uint64)) % np.uint64(bins)).astype(np.int64), (ids, 8), (shared, 8)), strict=True)))

    def by_document(group: pd.DataFrame) -> pd.DataFrame:
        ids, shared = from_planes(group["ids"], 8), from_planes(group["shared"], 8)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(changes(ids[order]))
        return pd.DataFrame({"doc_id": ids[order][first], "shared": [s.tobytes() for s in np.split(shared[order], first[1:])]})

    # Results go back in parts of many documents: a row for each document and bin would be too many.
    return (docs.mapInArrow(collect, "bin int, hashes binary, around binary, ids binary")
            .groupBy("bin").applyInPandas(compare, "part int, ids binary, shared binary")
            .groupBy("part").applyInPandas(by_document, "doc_id long, shared binary"))


def strings_at(docs: DataFrame) -> DataFrame:
    """What to remove or to compare: ``anchor``, ``doc_id``, ``start``, ``stop``
    and ``content``, the bytes around a shared anchor, in which all strings that
    it stands for start. Without content, the range is one to remove, and
    ``anchor`` only spreads the rows. ``docs`` has ``text`` and ``shared``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, shared in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "shared")), strict=True):
                text, shared = text.encode(), np.frombuffer(shared, np.int64)
                hashes, around, first, last = anchors(text)
                own, stop = keys(hashes, around), last + LENGTH
                settled = np.flatnonzero(np.isin(own | 1, shared))
                begins = np.flatnonzero(np.append(True, first[settled[1:]] > stop[settled[:-1]])[:len(settled)])
                ends = np.append(begins[1:], len(settled))[:len(begins)] - 1
                out += [(doc_id, doc_id, a, b, None) for a, b in
                        zip(first[settled[begins]].tolist(), stop[settled[ends]].tolist(), strict=True)]
                held = np.isin(own, shared)
                out += [(h, doc_id, a, b, text[a:b]) for h, a, b in
                        zip(hashes[held].tolist(), first[held].tolist(), stop[held].tolist(), strict=True)]
                if len(out) > 50_000:
                    yield rows(out)
                    out = []
            yield rows(out)

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], pa.binary() if i == 4 else pa.int64()) for i in range(5)],
            names=["anchor", "doc_id", "start", "stop", "content"])

    return docs.mapInArrow(cut, "anchor long, doc_id long, start long, stop long, content binary")


def earlier(ids: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string in ``contents``: whose it is, where it starts there, and
    whether one of a smaller id equals it."""
    sizes = np.array([len(c) for c in contents])
    owner = np.repeat(np.arange(len(contents)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, rank = suffix_array(np.frombuffer(b"".join(contents), np.uint8), LENGTH)
    order = order[place[order] + LENGTH <= sizes[owner[order]]]
    first = np.flatnonzero(changes(rank[order]))
    smallest = np.repeat(np.minimum.reduceat(ids[owner[order]], first), np.diff(np.append(first, len(order))))
    repeated = np.zeros(len(owner), bool)
    repeated[order] = smallest < ids[owner[order]]
    starts = np.flatnonzero(place + LENGTH <= sizes[owner])
    return owner[starts], place[starts], repeated[starts]


def repeated_ranges(strings: DataFrame) -> DataFrame:
    """``doc_id`` and ranges ``low`` to ``high`` of bytes to remove."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        shard, settled = Shard(), []
        for _, group in groupby(rows, key=lambda row: row[0]):
            shard.open_group()
            for _, doc_id, start, stop, content in group:
                if content is None:
                    settled.append((doc_id, start, stop))
                else:
                    shard.add(doc_id, start, content)
                    if shard.size > 4 * SHARD:
                        yield ranges(shard.sort())
            if shard.size > SHARD or len(settled) > 50_000:
                yield ranges(settled + shard.sort())
                shard, settled = Shard(), []
        yield ranges(settled + shard.sort())

    def ranges(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                          names=["doc_id", "low", "high"])

    return (strings.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(compare, "doc_id long, low long, high long"))


class Shard:
    """Bytes around anchors, to be sorted together. An anchor's group may be
    sorted in parts; what was the first of its kind stays for the next part."""

    def __init__(self):
        self.rows: list[tuple[int, int, bytes]] = []
        self.size = self.begun = self.done = 0

    def open_group(self) -> None:
        self.begun = len(self.rows)

    def add(self, doc_id: int, start: int, content: bytes) -> None:
        self.rows.append((doc_id, start, content))
        self.size += len(content)

    def sort(self) -> list[tuple[int, int, int]]:
        """Ranges in which strings of a smaller id are repeated, of rows that
        were not sorted before."""
        if not self.rows:
            return []
        ids, start = np.array([r[0] for r in self.rows]), np.array([r[1] for r in self.rows])
        owner, place, repeated = earlier(ids, [r[2] for r in self.rows])
        at = np.flatnonzero(repeated & (owner >= self.done))
        low, who = start[owner[at]] + place[at], owner[at]
        begins = np.append(True, (who[1:] != who[:-1]) | (low[1:] != low[:-1] + 1))[:len(at)]
        ends = np.append(begins[1:], True)[:len(at)]
        self.rows = [self.rows[i] for i in np.unique(owner[~repeated]) if i >= self.begun]
        self.begun, self.done, self.size = 0, len(self.rows), 0
        return list(zip(ids[who[begins]].tolist(), low[begins].tolist(), (low[ends] + LENGTH).tolist(), strict=True))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (bytes), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans``, the runs of removed bytes.

    Strings are judged on the input, so it doesn't matter what goes elsewhere.
    Rows that share an id don't count as earlier to each other. Rows without an
    id are left as they are. Null texts are empty.
    """
    docs = texts(docs)
    with_id = docs.filter("doc_id is not null")
    total = with_id.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shared = shared_anchors(with_id, total // FOR_BIN + 1)
    ranges = (repeated_ranges(strings_at(with_id.join(shared, "doc_id"))).groupBy("doc_id")
              .agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t.encode(), r) for t, r in zip(text, ranges, strict=True)],
                            columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Both joins take the same rows, which are shuffled once for them.
    joined = with_id.join(ranges, "doc_id", "left").unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)
    return joined.select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*")


def without(text: bytes, ranges) -> tuple[bytes, int, int, int]:
    """``text`` without ``ranges``, which are sorted and may overlap."""
    kept, at, spans = [], 0, 0
    for r in () if ranges is None else ranges:
        if r["low"] > at or not spans:
            kept.append(text[at:r["low"]])
            spans += 1
        at = max(at, r["high"])
    kept = b"".join(kept) + text[at:]
    return kept, len(text), len(text) - len(kept), spans


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
