"""Removal of lines that many documents share, kept reversible.

A ``LineIndex`` records exactly which document holds which line, and how many
hold each repeated one. Documents can be inserted and deleted at any time.
Cuckoo filters over the repeated lines, one per shard of the key space, are
stored with the index and follow each change. They tell most lines apart from
repeated ones without a join; only lines that pass are looked up in the exact
table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, stored

SPACE = b" \t\n\x0b\x0c\r"
SHORTEST = 20           # code points of a key that counts
FROM_DOCUMENTS = 3      # holding a line, it stays in one of them only
PER_SHARD = 50_000      # repeated lines in one filter
SENT = 64 << 20         # bytes of filters that are broadcast at once
FILTERS = "shard long, content binary"


def line_key(line: bytes) -> bytes | None:
    """128-bit key of a line without its outer white space and A-Z case; none
    for short lines."""
    line = line.strip(SPACE).lower()
    if len(line) < SHORTEST or len(line) < 4 * SHORTEST and len(line.decode()) < SHORTEST:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """16-bit tags of keys in buckets of four; a key has two buckets, and a
    full one passes a tag on to its other bucket."""

    def __init__(self, size: int = 0, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(size, 1) / 3))))
            self.table = np.zeros((buckets, 4), dtype=np.uint16)
        else:
            self.table = np.frombuffer(table, dtype=np.uint16).reshape(-1, 4)
        self.mask = len(self.table) - 1

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), dtype="<u4").reshape(-1, 4).astype(np.int64)
        tags, first = words[:, 2] % 65535 + 1, words[:, 1] & self.mask
        return tags, first, self.other(first, tags)

    def other(self, bucket, tag):
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def insert(self, keys: list[bytes]) -> bool:
        """Whether all found a place; if not, a larger filter is needed."""
        for tag, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for turn in range(500):
                free = next((b for b in buckets if not self.table[b].all()), None)
                if free is not None:
                    self.table[free, int((self.table[free] == 0).argmax())] = tag
                    break
                moved = int(self.table[buckets[0], turn % 4])
                self.table[buckets[0], turn % 4] = tag
                tag, buckets = moved, [self.other(buckets[0], moved)]
            else:
                return False
        return True

    def delete(self, keys: list[bytes]) -> None:
        """Take out keys that were inserted."""
        for tag, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            held = next(b for b in buckets if (self.table[b] == tag).any())
            self.table[held, int((self.table[held] == tag).argmax())] = 0

    def contains(self, keys: list[bytes]) -> np.ndarray:
        tags, first, second = self.places(keys)
        return ((self.table[first] == tags[:, None]) | (self.table[second] == tags[:, None])).any(axis=1)


HOLDERS = pa.schema([("key", pa.binary()), ("slot", pa.int64()), ("doc_id", pa.int64())])


def line_holders(docs: DataFrame) -> DataFrame:
    """``key``, ``slot`` (its place in the key space) and ``doc_id`` of every
    line that counts, once for each row. Rows without an id hold nothing."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = {k for k in map(line_key, set(text.encode().split(b"\n"))) if k}
                found += held
                ids += [doc_id] * len(held)
            slots = np.frombuffer(b"".join(found), dtype="<u4").reshape(-1, 4)[:, 0].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(slots), pa.array(ids, pa.int64())],
                                             schema=HOLDERS)

    with_text = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return with_text.mapInArrow(keys, "key binary, slot long, doc_id long")


@dataclass(frozen=True)
class LineIndex:
    """Which document holds which line, kept up as documents come and go.

    ``holders`` is the exact record, in order of ``slot`` within its files.
    ``repeated`` counts, for lines that at least ``least`` rows hold, these rows
    and names the largest id among them. ``filters`` has a cuckoo filter over
    these lines for each of ``shards`` equal parts of the key space.
    """

    holders: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    least: int

    @classmethod
    def of(cls, docs: DataFrame, least: int = FROM_DOCUMENTS, per_shard: int = PER_SHARD) -> LineIndex:
        holders = stored(line_holders(docs).sortWithinPartitions("slot"), "line-holders")
        repeated = stored(counted(holders, least), "repeated-lines")
        shards = repeated.count() // per_shard + 1
        return cls(holders, repeated, stored(built(repeated, shards), "line-filters"), shards, least)

    def insert(self, docs: DataFrame) -> LineIndex:
        added = stored(line_holders(docs), "added-lines")
        return self.changed(self.holders.union(added), added)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Forget the documents whose ``doc_id`` is in ``ids``."""
        ids = ids.select("doc_id").distinct()
        removed = stored(self.holders.join(ids, "doc_id", "left_semi").select("key", "slot", "doc_id"), "removed-lines")
        return self.changed(self.holders.join(ids, "doc_id", "left_anti").select("key", "slot", "doc_id"), removed)

    def changed(self, holders: DataFrame, rows: DataFrame) -> LineIndex:
        """The index over ``holders``, which differ from its own by ``rows``. Only
        the lines of these are counted anew; those that become repeated enter
        their shard's filter, and those that no longer are leave it."""
        holders = stored(holders.sortWithinPartitions("slot"), "line-holders")
        lines = rows.select("key").distinct()
        before = self.repeated.join(lines, "key", "left_semi").select("key", "slot")
        now = stored(counted(holders.join(lines, "key", "left_semi"), self.least), "recounted-lines")
        moves = (now.join(before, "key", "left_anti").select("key", "slot", F.lit(True).alias("enters"))
                 .union(before.join(now, "key", "left_anti").select("key", "slot", F.lit(False))))
        repeated = stored(self.repeated.join(lines, "key", "left_anti").select(now.columns).union(now), "repeated-lines")
        updated = stored(moved(self.filters, moves, self.shards), "moved-lines")
        full = updated.filter("content is null").select("shard")
        anew = built(repeated.withColumn("shard", shard_of(self.shards)).join(full, "shard", "left_semi"), self.shards)
        filters = stored(updated.filter("content is not null").union(anew), "line-filters")
        return LineIndex(holders, repeated, filters, self.shards, self.least)

    def possibly_repeated(self, most_bytes: int = SENT) -> DataFrame:
        """``holders`` without most of those whose line isn't repeated.

        Filters are sent to the workers in sets of at most ``most_bytes``, each for
        a range of shards. As files are in order of ``slot``, each set's scan
        skips the pages of the others.
        """
        largest = self.filters.agg(F.max(F.octet_length("content"))).first()[0]
        if largest is None:
            return self.holders.limit(0)
        at_once = max(1, most_bytes // largest)
        return reduce(DataFrame.union, (self.passing(first, min(first + at_once, self.shards))
                                        for first in range(0, self.shards, at_once)))

    def passing(self, first: int, end: int) -> DataFrame:
        """``holders`` of the shards from ``first`` to before ``end`` whose line the
        filters hold."""
        rows = self.filters.filter(F.col("shard").between(first, end - 1)).collect()
        shared = self.holders.sparkSession.sparkContext.broadcast({row.shard: bytes(row.content) for row in rows})

        @F.pandas_udf("boolean")
        def passes(keys: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            filters = {shard: CuckooFilter(table=table) for shard, table in shared.value.items()}
            for key, shard in keys:
                out, shard = np.zeros(len(key), dtype=bool), shard.to_numpy()
                for number in np.unique(shard):
                    if number in filters:
                        at = np.flatnonzero(shard == number)
                        out[at] = filters[number].contains(key.iloc[at].tolist())
                yield pd.Series(out)

        low, high = (-(-(n << 32) // self.shards) for n in (first, end))
        return self.holders.filter(F.col("slot").between(low, high - 1)).filter(passes("key", shard_of(self.shards)))


def counted(holders: DataFrame, least: int) -> DataFrame:
    """Lines that at least ``least`` rows hold, how many do, and the largest id."""
    return (holders.groupBy("key", "slot").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
            .filter(F.col("n") >= least))


def shard_of(shards: int) -> Column:
    return F.shiftright(F.col("slot") * shards, 32)


def built(repeated: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``content``, a filter over the repeated lines of each shard."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys, size = group["key"].tolist(), len(group)
        while not (made := CuckooFilter(size)).insert(keys):
            size *= 2
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "content": [made.table.tobytes()]})

    return repeated.select("key", shard_of(shards).alias("shard")).groupBy("shard").applyInPandas(build, FILTERS)


def moved(filters: DataFrame, moves: DataFrame, shards: int) -> DataFrame:
    """``filters`` after lines have entered and left. One without enough room, or
    that isn't there yet, comes without content."""

    def move(held: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        if lines.empty:
            return held
        content = None
        if len(held):
            kept = CuckooFilter(table=bytearray(held["content"].iloc[0]))
            kept.delete(lines["key"][~lines["enters"]].tolist())
            if kept.insert(lines["key"][lines["enters"]].tolist()):
                content = kept.table.tobytes()
        return pd.DataFrame({"shard": (held if len(held) else lines)["shard"].iloc[:1], "content": [content]})

    lines = moves.select("key", "enters", shard_of(shards).alias("shard"))
    return filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInPandas(move, FILTERS)


def without(text: str | None, keys) -> tuple[str, int, int]:
    """``text`` without the lines whose key is in ``keys``, its lines before,
    and how many were removed."""
    lines = (text or "").split("\n")
    if keys is None:
        return text or "", len(lines), 0
    keys = set(keys)
    kept = [line for line in lines if line_key(line.encode()) not in keys]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def remove_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` with such lines removed from ``text``, and ``n_lines`` (before)
    and ``n_dropped``.

    A line counts by its text without outer white space and A-Z case, from 20
    code points on. If it is among the repeated ones of the index, it stays only in the
    document with the largest id, there each time it occurs. Null texts become
    empty ones, which have one line. Rows without an id are neither counted nor
    changed.
    """
    index = index or LineIndex.of(docs)
    dropped = (index.possibly_repeated().join(index.repeated, ["key", "slot"])
               .filter("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("key").alias("keys")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(text: pd.Series, keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, k) for t, k in zip(text, keys, strict=True)],
                            columns=["text", "n_lines", "n_dropped"])

    joined = docs.alias("d").join(dropped.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    made = {"text", "n_lines", "n_dropped"}
    rest = [F.col(f"d.`{c}`") for c in docs.columns if c not in made]
    return joined.select(*rest, clean("d.text", "r.keys").alias("made_of_lines")).select(
        *(F.col("made_of_lines.text" if c == "text" else f"`{c}`") for c in docs.columns if c not in made - {"text"}),
        "made_of_lines.n_lines", "made_of_lines.n_dropped")


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated lines leaves of each document."""
    return remove_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
