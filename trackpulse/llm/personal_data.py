"""Personal identifiers: by their form, then by the company they keep.

E-mail and IP addresses, card and phone numbers are found by form first. These
seeds are then followed to others: a pattern is the word before an identifier,
and patterns and the strings they introduce vouch for each other in turn. A word
that introduces nearly nothing but identifiers of one kind also marks the strings
after it that no form describes.

Only Spark's own functions are used. No offsets come with Spark's regular
expression functions, so a match's place is the length of all gaps and matches
before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, stored

# The expressions can start only where a run of their first characters starts or
# the last match ended, and never give back what they took. Both keep the time
# in proportion to a text's length and change no match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][ -]?){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What may be an identifier of any other form: groups of digits, or a word with a
# digit or @. It starts after white space, a colon or an equals sign, and the
# punctuation around it is left out.
GROUP = r"(?:\([0-9]{1,7}+\)|[0-9]{1,7}+)"
IDENTIFIER = (r"(?<![\p{L}\p{N}+])(?<=(?:^|[\s:=])[^\s\p{L}\p{N}]{0,8})"
              rf"(?:\+?{GROUP}(?:[ ./-]{{1,3}}{GROUP}){{1,6}}(?![\p{{L}}\p{{N}}@])"
              r"|(?=[\p{L}\p{N}+])(?=\S{6})[^\s0-9@:=]*+[0-9@](?:\S*[\p{L}\p{N}])?)")
SHORTEST = 6            # characters of such a string
# The last word, if only white space and punctuation follow it.
WORD_BEFORE = r"(\p{L}\S*?)[^\p{L}\p{N}]*$"
SPAN = "struct<start:int,end:int,found:string,after:string>"
ROUNDS = 3
SUPPORT = 5             # different seeds that a pattern must introduce
CONFIDENCE = 0.9


def matches(expression: str, block: int = 256) -> Column:
    """Start, end (code points, end exclusive) and text of each match in
    ``text``, with the word before it as ``after``.

    An array that grows is copied at each step, so matches are placed block by
    block.
    """
    pieces = F.zip_with(F.split("text", expression, -1), F.regexp_extract_all("text", F.lit(expression), F.lit(0)),
                        lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    blocks = F.aggregate(
        F.array(pieces), F.expr("cast(array() as array<array<struct<gap:string,found:string>>>)"),
        lambda _, all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / block).cast("int")),
                                    lambda i: F.slice(all_, i * block + 1, block)))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"),
                        F.regexp_extract(F.right(piece["gap"], F.lit(40)), WORD_BEFORE, 1).alias("after"))
        return F.struct(end.alias("at"), F.when(piece["found"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    def add_block(done: Column, pieces: Column) -> Column:
        start = F.struct(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)).alias("at"),
                         F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))
        return F.concat(done, F.array(F.aggregate(pieces, start, add)))

    none = F.expr(f"cast(array() as array<struct<at:int,spans:array<{SPAN}>>>)")
    return F.aggregate(blocks, none, add_block, lambda done: F.flatten(F.transform(done, lambda b: b["spans"])))


def valid_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def valid_card(found: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(F.regexp_replace(found, "[ -]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    size = F.char_length(digits)
    return F.when(size.between(13, 19), F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0).otherwise(False)


def valid_phone(found: Column) -> Column:
    return F.char_length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)


VALID = {"email": lambda found: F.lit(True), "ip": valid_ip, "card": valid_card, "phone": valid_phone}


def by_form(kind: str) -> Column:
    all_ = F.filter(matches(FORMS[kind]), lambda m: VALID[kind](m["found"]))
    needed = {"email": "@", "phone": "+"}.get(kind)
    return F.when(F.contains("text", F.lit(needed)), all_).otherwise(F.array()) if needed else all_


def of_kind(kind: str) -> Column:
    """Spans found by form as ``kind``, ``start`` and ``end``."""
    return F.transform(kind, lambda m: F.named_struct(F.lit("kind"), F.lit(kind), F.lit("start"), m["start"],
                                                      F.lit("end"), m["end"]))


def apart(words: DataFrame) -> DataFrame:
    """Without the strings of no kind that share characters with one that has a kind."""
    start, end = (F.when(F.col("kind").isNotNull(), F.col(c)) for c in ("start", "end"))
    before, after = (Window.partitionBy("row").orderBy(by).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                     for by in (F.asc("start"), F.desc("start")))
    return (words.withColumn("last_end", F.max(end).over(before)).withColumn("next_start", F.min(start).over(after))
            .filter("kind is not null or (coalesce(last_end <= start, true) and coalesce(next_start >= end, true))")
            .drop("last_end", "next_start"))


def telling(edges: DataFrame) -> DataFrame:
    """``pattern`` and ``likely``, the kind of identifier that it introduces."""
    kinds = edges.groupBy("pattern", "kind").agg(F.sum("n").alias("n"), F.count("*").alias("support"))
    top = F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "support", "kind")))
    return (kinds.groupBy("pattern").agg(F.sum("n").alias("total"), top.alias("top"))
            .filter((F.col("top.n") / F.col("total") >= CONFIDENCE) & (F.col("top.support") >= SUPPORT))
            .select("pattern", F.col("top.kind").alias("likely")))


def discovered(rows: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start`` and ``end`` of further identifiers.

    ``rows`` has ``row``, the spans of each kind and ``others``, strings that may
    be identifiers. A pattern's confidence is the share of known identifiers of
    one kind in what it introduces. Strings that a confident pattern introduces
    count as known wherever else they stand, which may make further patterns
    confident.
    """
    seeds = [rows.select("row", F.lit(k).alias("kind"), F.inline(k)) for k in FORMS]
    others = rows.select("row", F.lit(None).cast("string").alias("kind"), F.inline("others"))
    words = apart(reduce(DataFrame.union, seeds, others.filter(F.char_length("found") >= SHORTEST)))
    words = stored(words.filter("after != ''").select("row", "kind", "start", "end", F.lower("found").alias("found"),
                                                      F.lower("after").alias("pattern")), "identifiers")
    edges = stored(words.groupBy("pattern", "found").agg(F.count("*").alias("n"), F.max("kind").alias("kind")), "edges")

    known = edges
    for turn in range(ROUNDS):
        sure = telling(known)
        if turn < ROUNDS - 1:
            led_to = edges.join(sure, "pattern").groupBy("found").agg(F.min("likely").alias("likely"))
            known = edges.join(led_to, "found", "left").withColumn("kind", F.coalesce("kind", "likely"))
    return words.filter("kind is null").join(sure, "pattern").select("row", F.col("likely").alias("kind"), "start", "end")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of spans of each kind found
    by form, and two arrays of ``kind``, ``start``, ``end``: ``base`` (by form)
    and ``spans`` (also those discovered), by kind and start.

    Matches of a kind don't overlap; those of different kinds may. Null and
    empty texts have none. What is discovered has at least six characters, and the
    word that tells its kind ends among the 40 characters before it: shorter
    strings and words further away stand by chance too often.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *(by_form(k).alias(k) for k in FORMS),
        matches(IDENTIFIER).alias("others"))
    rows = stored(rows, "personal-data")
    more = discovered(rows).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    rows = rows.join(more, "row", "left")

    def all_of_kind(kind: str) -> Column:
        more = F.coalesce("more", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))
        return F.array_sort(F.concat(of_kind(kind), F.filter(more, lambda m: m["kind"] == kind)))

    return rows.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
                       F.concat(*map(of_kind, FORMS)).alias("base"),
                       F.concat(*map(all_of_kind, FORMS)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, as text."""
    return find_personal_data(documents(spark, folder)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
