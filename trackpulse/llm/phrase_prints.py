"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would (each phrase is the shortest string
not met before), its set of phrases is hashed, and the minima of several hash
functions over the set form the fingerprint. Two fingerprints agree in about
the share of phrases that the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, stored, texts

HASHES = 64
STEP = np.uint64(0x9E3779B97F4A7C15)
ROUND = 1 << 16         # phrases hashed at a time
HEAD = 64               # code points of a text by which rows of one id are dealt


def parse(text: str, seen: set[str], start: int = 0) -> tuple[list[int], int]:
    """Ends of the new phrases from ``start`` on, and where the open rest begins.

    All beginnings of a phrase are phrases too, so the search for the shortest
    new one can start at a usual length and go up or down.
    """
    ends, n = [], len(text)
    while start < n:
        end = min(start + 3, n)
        if text[start:end] in seen:
            end += 1
            while end <= n and text[start:end] in seen:
                end += 1
            if end > n:
                break
        else:
            while end > start + 1 and text[start:end - 1] not in seen:
                end -= 1
        seen.add(text[start:end])
        ends.append(end)
        start = end
    return ends, start


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Minima:
    """Fingerprints of phrase sets: 16 bits of each hash function's minimum."""

    def __init__(self, hashes: int = HASHES):
        rng = np.random.default_rng(7)
        self.factors = rng.integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, text: str, ends: list[int]) -> np.ndarray:
        """``ends`` cut ``text`` into its phrases; no phrases give the print of
        the empty set."""
        least = np.full(len(self.factors), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        if ends:
            ends = np.array(ends)
            starts = np.concatenate(([0], ends[:-1]))
            codes = np.frombuffer(text[:ends[-1]].encode("utf-32-le"), dtype="<u4").astype(np.uint64)
            place = np.arange(1, len(codes) + 1) - np.repeat(starts, ends - starts)
            phrases = mixed(np.add.reduceat(mixed(codes + place.astype(np.uint64) * STEP), starts))
            for i in range(0, len(phrases), ROUND):
                least = np.minimum(least, (phrases[i:i + ROUND, None] * self.factors).min(axis=0))
        return mixed(least).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def by_descending_id(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``doc_id`` and ``text`` in descending order of id: each partition is in
    order and all before the next.

    Null ids come last; rows that share an id are ordered by text, so that many of
    them may be dealt to several partitions.
    """
    order = F.desc_nulls_last("doc_id"), F.left("text", F.lit(HEAD))
    return (texts(docs).repartitionByRange(*([ranges] if ranges else []), *order)
            .sortWithinPartitions(order[0], "text"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame, hashes: int = HASHES, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, and an edited version to see how far the
    fingerprint follows an edit.

    The edit replaces the last half of a text's code points by as many from
    the start of the next document in descending order of id (the first follows
    the last; a single document follows itself). Returns ``doc_id``,
    ``n_chars``, both fingerprints in hex, the edited text's SHA-256 and the
    likeness (0 to 1) to the edited text and to the next document. Equal texts
    have equal fingerprints; an empty text is like another empty text only.

    Documents are dealt to ``ranges`` of ids, by default as many as the session
    shuffles to. The last document of each range waits for the first of the next.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima, part = Minima(hashes), TaskContext.get().partitionId()
        first = before = None
        for batch in batches:
            out = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                document = parsed(minima, doc_id, text)
                if before:
                    out.append((*edit(minima, before, text, document.fingerprint), None, None, None))
                first, before = first or document, document
            if out:
                yield to_batch(out, OPEN)
        if before:
            yield to_batch([(before.doc_id, *[None] * 6, part, first.text, before.text)], OPEN)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = Minima(hashes)
        for batch in batches:
            out = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.append(edit(minima, parsed(minima, doc_id, text), following, parsed(minima, None, following).fingerprint))
            if out:
                yield to_batch(out, ARROW)

    done = stored(by_descending_id(docs, ranges).mapInArrow(compare, f"{RESULT}, part int, first string, last string"),
                  "fingerprints")
    # One row for each range that has documents; the order of ranges is found without their texts.
    borders = done.filter("part is not null")
    order = Window.orderBy("part")
    hosts = borders.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next"))
    closed = (borders.select("part", "doc_id", "last").join(hosts, "part")
              .join(borders.select(F.col("part").alias("next"), "first"), "next")
              .select("doc_id", "last", "first").mapInArrow(close, RESULT))
    return done.filter("part is null").drop("part", "first", "last").union(closed)


ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in (
    "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())])


OPEN = pa.schema([*ARROW, ("part", pa.int32()), ("first", pa.string()), ("last", pa.string())])


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


class Parsed(NamedTuple):
    """A document, the phrases of the part that an edit leaves, where that part's
    open rest begins, and the whole text's fingerprint."""

    doc_id: int | None
    text: str
    seen: set[str]
    ends: list[int]
    start: int
    fingerprint: np.ndarray


def parsed(minima: Minima, doc_id: int | None, text: str) -> Parsed:
    seen: set[str] = set()
    ends, start = parse(text[:len(text) - len(text) // 2], seen)
    return Parsed(doc_id, text, seen, ends, start, minima.of(text, ends + parse(text, set(seen), start)[0]))


def edit(minima: Minima, document: Parsed, following: str, following_print: np.ndarray) -> tuple:
    """Result row of a document, given the one that follows."""
    _, text, seen, ends, start, own = document
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    other = minima.of(edited, ends + parse(edited, seen, start)[0])
    return (document.doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(),
            other.tobytes().hex(), likeness(own, other), likeness(own, following_print))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of the documents, with their likeness after an edit."""
    return fingerprint_edits(documents(spark, folder))
