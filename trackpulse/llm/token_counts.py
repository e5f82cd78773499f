"""Token counts of whole texts under a ``tokenizers`` vocabulary.

The vocabulary splits at white space, so the count of a text is the sum over
its white-space separated chunks. Lengths are looked up in two tiers: a table
of the corpus's most frequent chunks, broadcast with a fixed number of
entries, then a cache that each Python worker fills by encoding what it
misses. Chunks never leave the task that reads them; only each task's few
thousand most frequent ones are added up to build the broadcast table.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, texts

FREQUENT = 65_536       # entries of the broadcast table
PER_TASK = 4_096        # candidates for it that each task hands in
CACHED = 600_000        # entries a worker's cache may hold before it starts anew
LONGEST = 64            # longer chunks are encoded each time, not cached

# str.split() breaks at these five, which the vocabulary does not call white space.
SEPARATORS = r"[\x1c-\x1f]"
# Character classes and case are the same in every Unicode version up to here.
LATIN = r"[\x21-ɏ]+"
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class ChunkLengths:
    """Token counts of chunks: frequent ones given, others encoded once."""

    def __init__(self, vocabulary: str, frequent: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import numpy as np
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends[number] = token.endswith("</w>")
        self.frequent = frequent or {}
        self.chunks = dict(self.frequent)
        self.pre_tokens: dict[str, int] = {}
        self.separators = regex.compile(SEPARATORS)
        self.latin = regex.compile(LATIN)
        self.pre_token = regex.compile(PRE_TOKEN)

    def encoded(self, items: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(items, add_special_tokens=False)]

    def learn(self, missing: set[str]) -> dict[str, int]:
        """Lengths of chunks. Latin ones are cut into the vocabulary's
        pre-tokens, of which each ends with exactly one word-end token, so all
        unknown pre-tokens are encoded in one call and told apart by it."""
        import numpy as np

        if len(self.pre_tokens) > CACHED:
            self.pre_tokens.clear()
        found, parts = {}, {}
        for chunk in missing:
            if self.latin.fullmatch(chunk) and not any(s in chunk for s in self.specials):
                parts[chunk] = self.pre_token.findall(chunk.lower())
            else:
                found[chunk] = 0
        found = dict(zip(found, self.encoded(list(found)), strict=True))
        unknown = list({p for ps in parts.values() for p in ps if p not in self.pre_tokens})
        if unknown:
            ids = self.tokenizer.encode_batch_fast([" ".join(unknown)], add_special_tokens=False)[0].ids
            ends = np.flatnonzero(self.ends[np.array(ids)])
            self.pre_tokens.update(zip(unknown, np.diff(ends, prepend=-1).tolist(), strict=True))
        for chunk, ps in parts.items():
            found[chunk] = sum(map(self.pre_tokens.__getitem__, ps))
        return found

    def count(self, batch: list[str]) -> list[int]:
        whole = [i for i, text in enumerate(batch) if self.separators.search(text)]
        counts = dict(zip(whole, self.encoded([batch[i] for i in whole]), strict=True))
        split = [() if i in counts else text.split() for i, text in enumerate(batch)]
        if len(self.chunks) > CACHED:
            self.chunks = dict(self.frequent)
        missing: set[str] = set()
        for chunks in split:
            missing.update(set(chunks).difference(self.chunks))
        learned = self.learn(missing)
        long = {c: n for c, n in learned.items() if len(c) > LONGEST}
        self.chunks.update(learned)
        out = [counts[i] if i in counts else sum(map(self.chunks.__getitem__, chunks))
               for i, chunks in enumerate(split)]
        for chunk in long:
            del self.chunks[chunk]
        return out


def frequent_chunks(docs: DataFrame, size: int = FREQUENT, per_task: int = PER_TASK) -> list[str]:
    """The most frequent chunks, from every task's own most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(text.split())
            if len(seen) > CACHED:
                seen = Counter(dict(seen.most_common(CACHED // 4)))
        top = [(c, n) for c, n in seen.most_common(per_task) if len(c) <= LONGEST]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([c for c, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    counted = texts(docs).select("text").mapInArrow(count, "chunk string, n long")
    top = (counted.groupBy("chunk").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "chunk").limit(size))
    return [row.chunk for row in top.select("chunk").collect()]


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    Counts equal those of the library without begin, end or other added
    tokens; the vocabulary's special strings inside a text count as their
    token. A null or empty text has 0 tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    lengths = ChunkLengths(vocabulary)
    frequent = lengths.learn({c for c in frequent_chunks(docs) if not lengths.separators.search(c)})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = ChunkLengths(*shared.value)
        for batch in batches:
            rows = batch.tolist()
            yield pd.Series([n for at in range(0, len(rows), 500) for n in counter.count(rows[at:at + 500])],
                            dtype="int64")

    return (texts(docs)
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                    n_tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of each document, to find those over a 2,048-token context."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents(spark, folder), path)
