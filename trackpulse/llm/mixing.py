"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Within a source, documents of a more
varied vocabulary are expected more often. The whole part of a document's
expected number of copies is certain, the fraction is its inclusion probability
for one more copy. For those, documents are ranked by random odds over inclusion odds (Pareto order
sampling) and taken in that order until the source's target is met.

A source may hold most of the rows, so no window spans a source: words are
summed by narrow slices of the ranking first, whole slices are settled from
those sums, and only the slice in which the target falls is ordered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)     # of the sources in code-point order, repeating
SLICES = 4096           # of a source's ranking
LEVELS = 16             # of documents by their value
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and
    ``source_size``: ``share`` of all words split by weight, none above
    ``most`` times its source's size, the excess reshared by weight.

    With sources sorted by the share at which each is full, the level at which
    the rest fits follows from running sums; one row per source takes part.
    """
    order = F.col("source").isNull().asc(), F.col("source").cast("binary").asc()
    ranked = sizes.withColumn("nth", F.row_number().over(W.orderBy(*order)) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    full = W.orderBy(F.col("cap") / F.col("weight"), "nth")
    before, onwards = full.rowsBetween(W.unboundedPreceding, -1), full.rowsBetween(0, W.unboundedFollowing)
    level = ((share * F.sum("source_size").over(W.partitionBy())
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    # The level at the first source that it doesn't fill holds for all later ones.
    shared = (ranked.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
              .withColumn("level", level)
              .withColumn("open", F.col("level") * F.col("weight") < F.col("cap")))
    final = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        full.rowsBetween(W.unboundedPreceding, 0))
    return (shared.withColumn("final", final)
            .select("source", "source_size",
                    F.when(F.col("final").isNull(), F.col("cap"))
                    .otherwise(F.least("cap", F.col("final") * F.col("weight"))).alias("target")))


def pareto_rank(uniform: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, mapped from [0, inf) into [0, 1)."""
    odds = (uniform / (1 - uniform)) / (inclusion / (1 - inclusion))
    return odds / (1 + odds)


def variety(words: Column) -> Column:
    """How varied an array of words is, from 0 to 1: the logarithm of the number
    of different ones over that of all (Herdan's C), which hardly depends on a
    text's length. It is 1 for up to one word."""
    return F.when(F.size(words) > 1, F.log(F.size(F.array_distinct(words))) / F.log(F.size(words))).otherwise(1.0)


def expected_copies(levels: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``levels`` (``source``, ``level`` and its ``words``) with ``source_size``,
    ``target``, ``expected`` and ``need``.

    A document's expected copies are in proportion to its level, none above
    ``most``, and such that a source's expected words are its target. ``need``
    are the words left to draw once all whole copies are taken.
    """
    joined = levels.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s")
    # High levels reach the most first. The factor at the first level that doesn't holds for all below.
    down = W.partitionBy("source").orderBy(F.desc("level"))
    before, onwards = down.rowsBetween(W.unboundedPreceding, -1), down.rowsBetween(0, W.unboundedFollowing)
    left = F.col("target") - most * F.coalesce(F.sum("words").over(before), F.lit(0))
    factor = F.when(F.sum("words").over(onwards) > 0, left / F.sum(F.col("words") * F.col("level")).over(onwards))
    found = F.first(F.when(F.col("factor") * F.col("level") < most - 1e-9, F.col("factor")), ignorenulls=True).over(
        down.rowsBetween(W.unboundedPreceding, 0))
    copies = F.when(F.col("source_size") > 0, F.coalesce(found * F.col("level"), F.lit(float(most)))).otherwise(0.0)
    return (joined.withColumn("factor", factor).withColumn("expected", copies)
            .withColumn("expected", F.when(F.abs(F.col("expected") - F.round("expected")) < 1e-9, F.round("expected"))
                        .otherwise(F.col("expected")))
            .withColumn("need", F.col("target") - F.sum(F.floor("expected") * F.col("words")).over(W.partitionBy("source")))
            .drop("factor", "words"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, seed: int = 0,
                value: Callable[[Column], Column] = variety) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (its source's), ``taken`` (words the mix takes), ``copies``,
    ``expected`` (copies on average over all seeds) and ``text_hash``.

    ``value`` rates a document from 0 to 1 by its words; one rated twice as high
    as another of its source is expected twice as often, up to two copies. The
    random number comes from ``seed``, ``doc_id`` and the text, so reruns agree;
    equal rows tie and either may fill the last place. Only whole copies are
    taken, so a source misses its target by half of a document at most. Null and
    empty texts have size 0 and take nothing; a null source is a source of its own
    and the last in order. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) + 0.5) / float(2 ** 53)
    level = F.greatest(F.lit(1), F.least(F.lit(LEVELS), F.ceil(value(F.col("words")) * LEVELS - 1e-9))).cast("int")
    sized = stored(docs.select("doc_id", "source", words.alias("words"), uniform.alias("uniform"),
                               F.xxhash64(text).alias("text_hash"))
                   .select("doc_id", "source", F.size("words").cast("long").alias("size"), level.alias("level"),
                           "uniform", "text_hash"), "mix-sizes")
    levels = stored(sized.groupBy("source", "level").agg(F.sum("size").alias("words")), "mix-levels")
    targets = source_targets(levels.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    expected = stored(expected_copies(levels, targets), "mix-expected")

    named = sized.join(expected.withColumnsRenamed({"source": "s", "level": "l"}), F.expr("source <=> s and level = l"))
    inclusion = F.col("expected") - F.col("certain")
    ranked = (named.drop("s", "l", "level").withColumn("certain", F.floor("expected"))
              .withColumn("rank", F.when(inclusion > 0, pareto_rank(F.col("uniform"), inclusion)))
              .withColumn("slice", F.floor(F.col("rank") * SLICES)))
    drawn = ranked.filter("slice is not null")

    # Words that each source still needs once whole slices before are taken.
    through = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, 0)
    slices = (drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
              .withColumn("left", F.col("need") - F.sum("words").over(through) + F.col("words"))
              .filter("left > 0"))
    slices = slices.select(F.col("source").alias("s"), F.col("slice").alias("k"), "left",
                           (F.col("words") <= F.col("left")).alias("whole"))
    placed = drawn.join(slices, F.expr("source <=> s and slice = k"), "left")

    within = (W.partitionBy("source", "slice").orderBy("rank", "doc_id", "size")
              .rowsBetween(W.unboundedPreceding, 0))
    border = placed.filter("not whole").withColumn(
        "extra", (F.sum("size").over(within) - F.col("size") / 2 <= F.col("left")).cast("long"))
    settled = placed.filter("whole is null or whole").withColumn("extra", F.coalesce(F.col("whole"), F.lit(False)).cast("long"))
    # Where only whole copies are due, nothing is drawn.
    certain = ranked.filter("slice is null").withColumn("extra", F.lit(0).cast("long"))
    return (settled.unionByName(border).unionByName(certain, allowMissingColumns=True)
            .withColumn("copies", F.col("certain") + F.col("extra"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies", "expected", "text_hash"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of 1.5 times the corpus with sources weighted 5, 2, 1."""
    return mix_sources(documents(spark, folder))
