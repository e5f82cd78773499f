"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives
each an integer name; then adjacent names are paired, the distinct pairs are
sorted into new names, and so on until one name is left per document. Two
documents end with the same name only if their texts are equal.

Blocks are sorted and joined by a 128-bit key, so that a text crosses the
network once at most; the distinct blocks are compared in full, and the keys
are drawn anew should two different blocks share one. Nothing groups the
copies of a document: repeated blocks are merged before they are shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, stored

BLOCK = 8192            # bytes
BUCKETS = 4096          # in which names are sorted; a name is bucket and rank


def with_names(rows: DataFrame, *key: str) -> DataFrame:
    """Replace the columns ``key`` by ``name``, an integer that stands for
    their values."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(BUCKETS))
    rank = F.row_number().over(W.partitionBy("bucket").orderBy(*key))
    names = stored(rows.select(*key).distinct().withColumn("bucket", bucket)
                   .select(*key, (rank.cast("long") * BUCKETS + F.col("bucket")).alias("name")), "names")
    return stored(rows.join(names, [*key]).drop(*key), "named")


def keyed_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``blocks``: each block's bytes ``b`` and key ``k1``, ``k2``.
    An empty text is one empty block."""
    return docs.withColumn("blocks", F.expr(f"""
        transform(transform(sequence(0, greatest(octet_length(text) - 1, 0) div {BLOCK}),
                            i -> substring(cast(text as binary), i * {BLOCK} + 1, {BLOCK})),
                  b -> struct(b, xxhash64({2 * seed}, b) as k1, xxhash64({2 * seed + 1}, b) as k2))"""))


def identify(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256``, ``n_blocks`` and ``name``: equal
    texts, and no others, share ``n_blocks`` and ``name``."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        blocks = (keyed_blocks(docs, seed).select(F.explode("blocks").alias("x")).select("x.*").distinct()
                  .groupBy("k1", "k2").count().filter("count > 1"))
        if blocks.isEmpty():
            break
    rows = stored(keyed_blocks(docs, seed).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.size("blocks").alias("n_blocks"), F.expr("transform(blocks, x -> struct(x.k1, x.k2))").alias("keys")), "keyed")

    named = with_names(rows.select("row", F.posexplode("keys").alias("place", "x")).select("row", "place", "x.*"),
                       "k1", "k2")
    most = rows.agg(F.max("n_blocks")).first()[0] or 1
    while most > 1:
        pairs = named.groupBy("row", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.expr("if(place % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(place % 2 = 1, name, null)")), F.lit(0)).alias("right"))
        named = with_names(pairs, "left", "right")
        most = (most + 1) // 2
    return rows.drop("keys").join(named.select("row", "name"), "row")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; among rows that
    share that id too, one stays. Null ids rank lowest; null and empty texts
    are equal. An empty table gives no rows.
    """
    rows = stored(identify(docs), "identified")
    groups = stored(rows.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one to keep of each."""
    return find_copies(documents(spark, folder))
