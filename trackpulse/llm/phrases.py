"""Collocations: phrases whose words occur together far more often than by chance.

Counts come from suffix trees of words, cut off at the longest phrase. Word
prefixes are grouped by a memory budget, each group's subtree is built on its own,
and a phrase's count is the sum of the leaves below it. Passes over the texts
before that find out which words, then which pairs and triples, are frequent enough
to matter; fixed-size bitmaps tell them to the tasks, so that suffixes end where a
phrase can't be frequent any more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackpulse.llm.bitmaps import BITS, bitmap_of
from trackpulse.llm.shingles import STEP, mixed, portions
from trackpulse.llm.suffix_arrays import changes
from trackpulse.llm.tables import documents, stored

LONGEST = 5              # words of a phrase
OFTEN = 100              # occurrences from which on a phrase counts
FIRST = 2000             # phrases returned for each language
SPARSE = 3               # phrases of up to so many words have a bitmap
HASH_BITS = 40           # that tell phrases apart while they are only sifted
LEAVES = 200_000         # in a group of subtrees, or twice as many
AT_ONCE = 1 << 21        # counts a task gathers before it passes them on

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_ends_piece = np.zeros(256, bool)
_ends_piece[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_parts = _ends_piece.copy()
_parts[[0x20, 0x09]] = True


def after(values: np.ndarray, k: int) -> np.ndarray:
    """What stands ``k`` places further on, zeros past the end."""
    return np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))


class Words:
    """All words of some texts: ``hashes`` (of language and word), ``check`` (a
    second hash), and how many words of its piece follow each one."""

    def __init__(self, texts: list[str], langs: list[str]):
        coded = [text.encode() for text in texts]
        self.data = _lower[np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)]
        parts = _parts[self.data]
        self.starts = np.flatnonzero(~parts & np.append(True, parts[:-1]))
        self.ends = np.flatnonzero(parts & np.append(False, ~parts[:-1]))
        sizes = self.ends - self.starts
        self.text = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), self.starts, side="right")
        self.hashes = self.check = np.zeros(0, np.uint64)
        self.follow = np.zeros(len(sizes), np.int64)
        if len(sizes):
            first = np.cumsum(sizes) - sizes
            places = np.arange(1, sizes.sum() + 1) - np.repeat(first, sizes)
            letters = mixed(self.data[~parts] + places.astype(np.uint64) * STEP)
            tongue = np.array([hash_of(lang) for lang in langs], np.uint64)[self.text]
            self.hashes = mixed(np.add.reduceat(letters, first) + tongue)
            self.check = mixed(np.add.reduceat(letters * (letters >> np.uint64(32) | np.uint64(1)), first) ^ tongue)
            piece = np.cumsum(_ends_piece[self.data])[self.starts]
            last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True))
            self.follow = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(sizes))


@lru_cache(1024)
def hash_of(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def readings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """The languages and words of limited portions of the texts."""
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, last in portions(texts):
            yield langs[first:last], Words(texts[first:last], langs[first:last])


def counted(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(hashes), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)


def known_runs(read: Words, bitmaps: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length from 1 on, at which places a phrase of so many words starts
    that may be frequent. The last length has no bitmap yet: it is judged by its
    parts alone, and its hashes are returned."""
    on, key, runs = np.ones(len(read.hashes), bool), read.hashes, []
    for k, bitmap in enumerate([*bitmaps, None]):
        if k:
            on = on & after(on, 1) & (read.follow >= k)
            key = mixed(mixed(key + np.uint64(k)) + after(read.hashes, k))
        if bitmap is not None:
            on = on & holds(bitmap, key)
        runs.append(on)
    return runs, key & np.uint64((1 << HASH_BITS) - 1)


def frequent(docs: DataFrame, often: int, bits: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bitmap over the hashes of frequent phrases one word longer than those of
    the bitmaps in ``shorter``. It may hold others too."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [], [], 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in counted(hashes, counts)],
                                              names=["hash", "n"])

        for _, read in readings(batches):
            runs, key = known_runs(read, shared.value)
            keys, n = np.unique(key[runs[-1]], return_counts=True)
            hashes.append(keys)
            counts.append(n)
            held += len(keys)
            if held > AT_ONCE:
                yield done()
                hashes, counts, held = [], [], 0
        if hashes:
            yield done()

    found = (docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= often))
    out = np.zeros((-(-bits // 32768), 4096), np.uint8)
    for row in bitmap_of(found, "hash", bits).toLocalIterator():     # bits / 8 bytes at most
        out[row.bucket - 1] = np.frombuffer(row.bitmap, np.uint8)
    return out.ravel()


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def leaves(docs: DataFrame, bitmaps: list[np.ndarray], longest: int) -> DataFrame:
    """``lang``, ``words`` and ``n``: each frequent word with what follows it in
    its piece, up to ``longest`` words and as long as the bitmaps allow. The leaf
    without words counts all words of the language."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, read in readings(batches):
            runs = known_runs(read, shared.value)[0][:-1]
            while len(runs) < longest:
                runs.append(runs[-1] & after(runs[len(shared.value) - 1], len(runs) + 1 - len(shared.value))
                            & (read.follow >= len(runs)))
            known, length, key, check = runs[0], np.sum(runs, axis=0), read.hashes, read.check
            for k, on in enumerate(runs[1:longest], 1):
                turn = mixed(np.array([k], np.uint64))
                key = np.where(on, mixed(mixed(key + turn) + after(read.hashes, k)), key)
                check = np.where(on, mixed(mixed(check ^ turn) ^ after(read.check, k)), check)
            at = np.flatnonzero(known)
            at = at[np.argsort(key[at], kind="stable")]
            new = np.flatnonzero(changes(key[at]) | changes(check[at]))
            one, n = at[new], np.diff(np.append(new, len(at)))
            data = read.data.tobytes()
            found = [[data[a:b].decode() for a, b in zip(read.starts[i:i + k].tolist(), read.ends[i:i + k].tolist())]
                     for i, k in zip(one.tolist(), length[one].tolist())]
            sizes = np.bincount(read.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in read.text[one].tolist()] + langs, pa.string()),
                 pa.array(found + [[]] * len(langs), pa.list_(pa.string())),
                 pa.array(np.append(n, sizes), pa.int64())], names=["lang", "words", "n"])

    return (docs.mapInArrow(suffixes, "lang string, words array<string>, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")))


def grouped_by_prefix(found: DataFrame, most_leaves: int, longest: int) -> DataFrame:
    """``found`` with the ``part`` and ``place`` of its group. A prefix with more
    leaves than fit is divided by its next word; the others are put together until
    a group is full."""
    found = found.withColumn("prefix", F.slice("words", 1, 1))
    for size in range(2, longest + 1):
        large = stored(found.groupBy("lang", "prefix").agg(F.count("*").alias("large"))
                       .filter(F.col("large") > most_leaves), "large-prefixes")
        if large.isEmpty():
            break
        found = stored(found.join(large, ["lang", "prefix"], "left").withColumn(
            "prefix", F.when(F.col("large").isNull(), F.col("prefix")).otherwise(F.slice("words", 1, size)))
            .drop("large"), "phrase-leaves")
    sizes = found.groupBy("lang", "prefix").count().withColumn("part", F.expr("pmod(xxhash64(lang, prefix), 256)"))
    before = F.sum("count").over(Window.partitionBy("part").orderBy("lang", "prefix")) - F.col("count")
    return found.join(sizes.withColumn("place", F.floor(before / most_leaves)).drop("count"), ["lang", "prefix"])


def phrase_counts(docs: DataFrame, often: int = OFTEN, longest: int = LONGEST, bits: int = BITS,
                  most_leaves: int = LEAVES) -> DataFrame:
    """``lang``, ``words`` and ``n`` of all phrases of 1 to ``longest`` words that
    occur at least ``often`` times in that language, overlaps included. The phrase
    without words stands for all words of the language."""
    bitmaps: list[np.ndarray] = []
    for _ in range(min(SPARSE, longest)):
        bitmaps.append(frequent(docs, often, bits, bitmaps))
    found = stored(leaves(docs, bitmaps, longest), "phrase-leaves")

    def subtree(group: pd.DataFrame) -> pd.DataFrame:
        """Leaves in order; each node is a run of them that begin alike."""
        group = group.assign(words=group["words"].map(tuple)).sort_values(["lang", "words"], ignore_index=True)
        counts, out = group["n"].to_numpy(), []
        size = group["words"].map(len).to_numpy()
        same = np.append(False, (group["lang"].to_numpy()[1:] == group["lang"].to_numpy()[:-1]))
        for depth in range(1, longest + 1):
            word = np.array([w[depth - 1] if len(w) >= depth else None for w in group["words"]], object)
            same = same & np.append(False, word[1:] == word[:-1])
            first = np.flatnonzero(~same)
            deep = first[size[first] >= depth]
            if len(deep):
                out.append(pd.DataFrame({"lang": group["lang"].iloc[deep], "n": np.add.reduceat(counts, first)[
                    size[first] >= depth], "words": [list(w[:depth]) for w in group["words"].iloc[deep]]}))
        return pd.concat(out)[["lang", "words", "n"]]

    whole = found.filter("size(words) = 0").select("lang", "words", "n")
    grouped = grouped_by_prefix(found.filter("size(words) > 0"), most_leaves, longest)
    return (grouped.select("part", "place", "lang", "words", "n").groupBy("part", "place")
            .applyInPandas(subtree, "lang string, words array<string>, n long").union(whole)
            .groupBy("lang", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= often))


def collocations(docs: DataFrame, often: int = OFTEN, longest: int = LONGEST, first: int = FIRST,
                 **limits: int) -> DataFrame:
    """The ``first`` collocations of each language, by how much more often their
    words occur together than apart.

    Texts are split at ``.,;:!?`` and line ends, then at spaces and tabs, with A-Z
    in lower case. A phrase of 2 to ``longest`` words that occurs ``a`` times, of
    ``n`` words in all, is judged where it falls apart most easily: cut into parts
    that occur ``l`` and ``r`` times, it scores ``1000 * a * n / (l * r)``, rounded
    down. A phrase that never occurs outside a longer one is left out. Null texts
    are empty, a null ``lang`` is ``und``. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(docs, often, longest, **limits), "phrase-counts")
    total = counts.filter("size(words) = 0").select("lang", "n")
    phrases = counts.filter("size(words) > 1").withColumnRenamed("n", "a")
    inside = phrases.filter("size(words) > 2").select("lang", F.col("a").alias("within"), F.explode(F.expr(
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"))
    inside = inside.groupBy("lang", "words").agg(F.max("within").alias("within"))
    phrases = phrases.join(inside, ["lang", "words"], "left").filter("within is null or within < a")
    cut = (phrases.select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
           .withColumn("left", F.expr("slice(words, 1, k)"))
           .withColumn("right", F.expr("slice(words, k + 1, size(words) - k)")))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("words").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "anlr"}
    score = F.expr(f"(1000BD * ({exact['a']} * {exact['n']})) div ({exact['l']} * {exact['r']})")
    weakest = (cut.join(total, "lang").groupBy("lang", "words", "a", "n")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= first)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in the ``documents`` table."""
    return collocations(documents(spark, folder))
