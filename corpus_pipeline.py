"""From raw documents to a mix of encoded training text.

Each stage takes what the one before kept and returns a table of documents;
the last one returns them encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.line_copies import remove_repeated_lines
from trackpulse.llm.mixing import mix_sources
from trackpulse.llm.near_copies import find_near_copies
from trackpulse.llm.pieces import encode_pieces
from trackpulse.llm.quality import GOOD, learn_quality
from trackpulse.llm.tables import documents, stored

def whole(docs: DataFrame) -> DataFrame:
    """Documents in one column, beside what they are found by, so that none of
    their own columns meets one that a stage adds."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if
    nothing can be learned from the labels."""
    score = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(score("text") >= GOOD) if score else docs


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text", "n_chars")), F.lit(None).alias("no more"))
    cleaned = remove_repeated_lines(docs.select("doc_id", "text", others.alias("others")))
    return cleaned.select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"),
                          "others.*").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = find_near_copies(docs).filter("kept").selectExpr("doc_id as kept_id", "text_hash as kept_hash")
    return (whole(docs).join(kept, F.expr("doc_id <=> kept_id and text_hash = kept_hash"))
            .dropDuplicates(["doc_id", "text_hash"]).select("document.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = (mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"))
             .agg(F.sum("copies").alias("copies")).filter("copies > 0"))
    return (whole(docs).dropDuplicates(["doc_id", "text_hash"])
            .join(taken, F.expr("doc_id <=> taken_id and text_hash = taken_hash"))
            .select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
