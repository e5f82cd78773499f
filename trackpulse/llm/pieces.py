"""Encoding texts into SentencePiece ids, and back.

No piece of such a vocabulary has a space after another character, so a text
is a series of independent units: spaces and what follows up to the next one.
Workers keep the ids of units they have met. The new units of a batch are
joined, a suffix array indexes them, a binary search finds every piece's
occurrences at once, and these edges, sorted by position, are relaxed in the
vocabulary's merge order until no two neighbours form a piece.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackpulse.llm.suffix_arrays import occurrences, suffix_array
from trackpulse.llm.tables import documents

UNIT = re.compile(" *[^ ]+| +")
CACHED = 400_000        # units a worker's cache may hold before it starts anew
LONG = 256              # bytes; longer units are relaxed one by one and not kept
BATCH = 1 << 20         # bytes of new units indexed at a time
NEVER = np.iinfo(np.int64).max


class Pieces:
    """A byte-pair vocabulary with byte fallback, from its model file's content."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self.size = library.vocab_size()
        self.bytes_ = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        normal = [i for i in range(self.size)
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = np.array(normal)
        self.texts = [library.id_to_piece(i).replace("▁", " ").encode() for i in normal]
        if any(b" " in text.lstrip(b" ") for text in self.texts):
            raise ValueError("the vocabulary has pieces with a space after another character")
        self.lengths = np.array([len(text) for text in self.texts])
        scores = np.array([-library.get_score(i) for i in normal])
        self.ranks = np.unique(scores, return_inverse=True)[1]  # the best score first; equal ones tie
        self.decoded = [b""] * self.size
        for i, text in zip(normal, self.texts, strict=True):
            self.decoded[i] = text
        for b, i in enumerate(self.bytes_):
            self.decoded[i] = bytes([b])
        self.known: dict[str, bytes] = {}

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of each occurrence within a unit, by position.
        ``ends`` has the end of the unit that each byte belongs to."""
        order, _ = suffix_array(data, int(self.lengths.max()))
        low, high = occurrences(data, order, self.texts)
        piece = np.repeat(np.arange(len(low)), high - low)
        start = order[np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        end = start + self.lengths[piece]
        inside = end <= ends[np.minimum(start, len(ends) - 1)]
        start, end, piece = start[inside], end[inside], piece[inside]
        by_position = np.argsort(start)
        return start[by_position], end[by_position], piece[by_position]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as 32-bit numbers."""
        coded = [unit.encode() for unit in units]
        data = np.frombuffer(b"".join(coded), np.uint8)
        sizes = np.array([len(c) for c in coded])
        stops = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(units)), sizes)
        start, end, piece = self.edges(data, stops[owner])

        starts_symbol = np.append((data & 0xC0) != 0x80, True)
        passed = np.concatenate(([0], np.cumsum(starts_symbol)))
        merges = passed[end] - passed[start] > 1
        long = sizes[owner[start]] > LONG
        self.relax(starts_symbol, owner, start[merges & ~long], end[merges & ~long], self.ranks[piece[merges & ~long]])
        for unit in np.flatnonzero(sizes > LONG):
            of_unit = slice(*np.searchsorted(start, [stops[unit] - sizes[unit], stops[unit]]))
            relax_long(starts_symbol, int(stops[unit] - sizes[unit]), int(stops[unit]), start[of_unit].tolist(),
                       end[of_unit].tolist(), self.ranks[piece[of_unit]].tolist())

        # A piece from one remaining boundary to the next is a token; bytes of
        # characters that no piece covers are tokens of their own.
        boundary = np.flatnonzero(starts_symbol)
        following = np.zeros(len(data) + 1, np.int64)
        following[boundary[:-1]] = boundary[1:]
        token = following[start] == end
        ids = self.bytes_[data]
        covered = np.zeros(len(data) + 1, np.int64)
        np.add.at(covered, start[token], 1)
        np.add.at(covered, end[token], -1)
        kept = np.cumsum(covered[:-1]) == 0
        ids[start[token]] = self.ids[piece[token]]
        kept[start[token]] = True
        counts = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], stops))] * 4
        flat = ids[kept].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist(), strict=True)]

    def relax(self, boundary: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray,
              rank: np.ndarray) -> None:
        """Merge in all units side by side, in each the best pair at a time: the
        edge of lowest rank, then leftmost, with one boundary inside. That
        boundary goes, and with it every edge that starts or ends there."""
        place = np.flatnonzero(boundary)
        first, last = np.searchsorted(place, start, "right"), np.searchsorted(place, end)
        total = np.concatenate(([0], np.cumsum(place)))
        inside, where = last - first, total[last] - total[first]  # how many boundaries, and the sum of their places
        unit = owner[start]
        key = rank.astype(np.int64) << 32 | start
        while len(start):
            new = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
            sizes = np.diff(np.append(new, len(unit)))
            open_ = np.where(inside == 1, key, NEVER)
            best = np.repeat(np.minimum.reduceat(open_, new), sizes)
            chosen = (open_ == best) & (best != NEVER)
            # Edges of equal rank from one place are one and the same piece.
            gone = np.repeat(np.maximum.reduceat(np.where(chosen, where, -1), new), sizes)
            boundary[where[chosen]] = False
            over = (start < gone) & (gone < end)
            inside, where = inside - over, where - np.where(over, gone, 0)
            alive = (gone >= 0) & (start != gone) & (end != gone) & (inside > 0)
            start, end, key, unit = start[alive], end[alive], key[alive], unit[alive]
            inside, where = inside[alive], where[alive]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_batch([text])[0]

    def encode_batch(self, batch: list[str]) -> list[np.ndarray]:
        split = [UNIT.findall(" " + text.replace("▁", " ")) if text else [] for text in batch]
        if len(self.known) > CACHED:
            self.known.clear()
        new = list({unit for units in split for unit in set(units).difference(self.known)})
        at = 0
        while at < len(new):
            stop, size = at, 0
            while stop < len(new) and (stop == at or size + 4 * len(new[stop]) < 4 * BATCH):
                size += 4 * len(new[stop])
                stop += 1
            self.known.update(zip(new[at:stop], self.encode_units(new[at:stop]), strict=True))
            at = stop
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<i4") for units in split]
        for unit in new:
            if len(unit) > LONG:
                del self.known[unit]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space put before it for encoding."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def relax_long(boundary: np.ndarray, first: int, last: int, start: list[int], end: list[int], rank: list[int]) -> None:
    """Merge in one long unit with a queue of neighbours that form a piece."""
    ranks = dict(zip(zip(start, end, strict=True), rank, strict=True))
    place = [first + i for i in np.flatnonzero(boundary[first:last]).tolist()] + [last]
    after, before = dict(zip(place, place[1:])), dict(zip(place[1:], place))
    queue = [(ranks[a, c], a, b, c) for a, b, c in zip(place, place[1:], place[2:]) if (a, c) in ranks]
    heapq.heapify(queue)
    while queue:
        _, a, b, c = heapq.heappop(queue)
        if after.get(a) != b or after.get(b) != c:
            continue
        boundary[b] = False
        del after[b]
        after[a], before[c] = c, a
        for x, y, z in ((before.get(a), a, c), (a, c, after.get(c))):
            if (x, z) in ranks:
                heapq.heappush(queue, (ranks[x, z], x, y, z))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``pieces``, the ids of the whole text as the library gives
    them without begin and end tokens, and ``round_trip``, whether decoding them
    gives the text again.

    A null or empty text has no ids. A text with the character U+2581, which
    stands for a space in the vocabulary, decodes with spaces instead.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("pieces", "round_trip")
    names = [*docs.columns, "pieces", "round_trip"]
    at = names.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [text or "" for text in batch.column(at).to_pylist()]
                ids = pieces.encode_batch(texts)
                same = [pieces.decode(i) == text for i, text in zip(ids, texts, strict=True)]
                offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(same)],
                                                 names=names)

    schema = T.StructType([*docs.schema, T.StructField("pieces", T.ArrayType(T.IntegerType())),
                           T.StructField("round_trip", T.BooleanType())])
    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, column: str = "pieces") -> DataFrame:
    """``encoded`` with ``text``, what the ids in ``column`` stand for; a ``text``
    that was there is replaced.

    Null or empty ids give an empty text, and null among them counts for nothing.
    """
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(shared.value)
        for batch in batches:
            yield pd.Series([pieces.decode(np.asarray(ids, np.int32)) for ids in batch], dtype=object)

    ids = F.coalesce(F.array_compact(F.col(column)), F.array().cast("array<int>"))
    return encoded.withColumn("text", decode(ids))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of each document."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(documents(spark, folder).select("doc_id", "text"), path).drop("text")
