"""The prefix trie of conversations: which openings they share, and how much
reading is saved by keeping what was computed for a shared opening.

A burst trie. Conversations wait in containers that hang under a common prefix.
A container that grows too large bursts: its members move into new containers,
one for each turn that follows what they all have in common. The containers that
remain are sorted and swept into nodes, each in one task; the nodes above them
are put together from the containers' totals, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trackpulse.llm.tables import stored

TURN = 16                # bytes of a turn's id
MOST_TURNS = 100_000     # in a container of more than one sequence
IDS_AT_ONCE = 1 << 16    # conversations whose ids are joined in one row
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODE = pa.schema([("head", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
NODE_DDL = ("head binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, ends_sha256 string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation as ``conv_id``, ``path`` (the 16-byte ids of its turns,
    joined) and ``words`` (of each turn's text).

    Turns are ordered by ``turn``, null first; equal numbers by role and the
    first 32 characters of the text, then by id. A turn's id depends on its role
    and text, of which null counts as empty. Rows without a ``conv_id`` are left
    out. Texts are read where they lie and never shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role, F.left(text, F.lit(32)),
                    F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    turns = (conversations.filter("conv_id is not null").select("conv_id", turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return turns.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row per ``path``: ``words``, ``n`` conversations, the smallest
    ``conv_id`` and ``ends_sha256``, the digest of all their ids in order.

    Ids meet as joined text of a limited range each, so that a sequence that very
    many conversations repeat reaches its task in few rows.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = (sequences.groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
             .agg(F.any_value("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                  F.array_join(ids, ",").alias("ids")))
    kept = ["path", "words", "n", "conv_id"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = digest = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and last["path"] == row["path"]:
                    digest.update(b"," + row["ids"].encode())
                    last["n"] += row["n"]
                    continue
                if last:
                    done.append(last | {"ends_sha256": digest.hexdigest()})
                last, digest = {c: row[c] for c in kept}, hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if last:
            yield pa.RecordBatch.from_pylist([last | {"ends_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n", pa.int64()),
                        ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    return (parts.repartition("path").sortWithinPartitions("path", "part")
            .mapInArrow(digests, "path binary, words array<int>, n long, conv_id long, ends_sha256 string"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    turns = 0
    while one[turns * TURN:(turns + 1) * TURN] == other[turns * TURN:(turns + 1) * TURN] != b"":
        turns += 1
    return turns


@F.udf(BinaryType())
def common_path(one, other):
    return bytes(one[:shared_turns(bytes(one), bytes(other)) * TURN])


def burst(rows: DataFrame, most_turns: int) -> tuple[DataFrame, list[DataFrame]]:
    """``rows`` with the ``head`` of the container each waits in, and for each
    round of bursts a table of ``head``, ``fork`` (what the members of that
    container have in common) and its ``words``.

    A sequence that ends at a fork is in no container; its head is null.
    """
    rows, rounds = stored(rows.withColumn("head", F.lit(b"")), "trie-rows"), []
    while True:
        held = rows.filter("head is not null").groupBy("head").agg(
            F.sum(F.size("words")).alias("turns"), F.min(F.struct("path", "words")).alias("first"),
            F.max("path").alias("last"))
        forks = stored(held.filter(F.col("turns") > most_turns).filter("first.path <> last")
                       .select("head", common_path("first.path", "last").alias("fork"), "first.words")
                       .withColumn("words", F.expr("slice(words, 1, int(length(fork) / 16))")), "trie-forks")
        if forks.isEmpty():
            return rows, rounds
        rounds.append(forks)
        next_turn = F.expr(f"substring(path, 1, length(fork) + {TURN})")
        rows = stored(rows.join(forks.drop("words"), "head", "left").withColumn(
            "head", F.when(F.col("fork").isNull(), F.col("head")).when(F.expr("path <> fork"), next_turn))
            .drop("fork"), "trie-rows")


def sweep(head: bytes, members: list[dict]) -> Iterator[dict]:
    """The nodes of one container, given its members in order. The first one,
    where the container hangs, carries ``head``; its parent lies outside."""
    start, nodes, above, before = len(head) // TURN, [], [], None

    def close(depth: int) -> None:
        while above and above[-1]["depth"] > depth:
            node = above.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("words")
            if above:
                parent = above[-1]
                node["parent"] = parent
                parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
                parent["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    parent[total] += node[total]

    for row in members:
        common = start - 1 if before is None else shared_turns(before, row["path"])
        close(common)
        for depth in range(common + 1, len(row["path"]) // TURN + 1):
            above.append({"head": None, "depth": depth, "conv_id": row["conv_id"], "n_convs": 0, "n_children": 0,
                          "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_MEMBERS,
                          "words": row["words"][depth - 1] if depth else 0})
            nodes.append(above[-1])
        above[-1]["n_convs"] += row["n"]
        above[-1]["conv_id"] = min(above[-1]["conv_id"], row["conv_id"])
        above[-1]["ends_sha256"] = row["ends_sha256"]
        before = row["path"]
    close(start - 1)
    nodes[0]["head"] = head
    for node in nodes:
        parent = node.pop("parent", None)
        yield node | {"parent_conv_id": parent["conv_id"] if parent else None}


def swept(rows: DataFrame) -> DataFrame:
    """The nodes of all containers."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, members = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if members and row["head"] != head:
                    yield pa.RecordBatch.from_pylist(list(sweep(head, members)), schema=NODE)
                    members = []
                head = row["head"]
                members.append(row)
        if members:
            yield pa.RecordBatch.from_pylist(list(sweep(head, members)), schema=NODE)

    return (rows.filter("head is not null").repartition("head").sortWithinPartitions("head", "path")
            .mapInArrow(nodes, NODE_DDL))


def joined_nodes(forks: DataFrame) -> DataFrame:
    """The nodes from each burst container's head down to its fork."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                saved, depth = row["saved_tokens"], len(row["fork"]) // TURN
                ends, children = row["ends_sha256"] or NO_MEMBERS, row["n_children"]
                for at in range(depth, len(row["head"]) // TURN - 1, -1):
                    saved += (row["n_convs"] - 1) * (row["words"][at - 1] if at else 0)
                    made.append({"head": None, "depth": at, "conv_id": row["conv_id"], "n_convs": row["n_convs"],
                                 "parent_conv_id": row["conv_id"], "n_children": children,
                                 "n_leaves": row["n_leaves"], "saved_tokens": saved, "ends_sha256": ends})
                    ends, children = NO_MEMBERS, 1
                made[-1] |= {"head": row["head"], "parent_conv_id": None}
            yield pa.RecordBatch.from_pylist(made, schema=NODE)

    return forks.mapInArrow(nodes, NODE_DDL)


def sequence_trie(sequences: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """Every node of the trie of ``sequences`` (see ``turn_sequences``): each
    distinct beginning of one, from the empty one on.

    ``conv_id`` and ``depth`` name a node: the smallest conversation that begins
    so, and for how many turns. ``n_convs`` conversations do, and those that end
    there give ``ends_sha256``. ``n_leaves`` and ``saved_tokens`` count the whole
    subtree: nodes without children, and words of a node's last turn that need not
    be read again by all conversations but one. Without sequences there is no node.
    One conversation must fit into a row; nothing else is held in one place.
    """
    rows, rounds = burst(distinct_sequences(sequences), most_turns)
    nodes = stored(swept(rows), "trie-nodes")
    ending = rows.filter("head is null").select("path", "n", F.col("conv_id").alias("ending"), "ends_sha256")
    fork = F.expr(f"substring(head, 1, length(head) - {TURN})").alias("fork")
    for forks in reversed(rounds):
        below = nodes.filter("length(head) > 0").groupBy(fork).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_children"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")))
        whole = (forks.join(below, "fork").join(ending, F.col("fork") == F.col("path"), "left")
                 .withColumn("n_convs", F.expr("n_convs + coalesce(n, 0)"))
                 .withColumn("conv_id", F.least("conv_id", "ending")))
        nodes = nodes.union(stored(joined_nodes(whole), "trie-nodes"))
    if rounds:
        owner = nodes.filter("length(head) > 0").groupBy(fork).agg(F.min("conv_id").alias("owner")).join(
            ending.select(F.col("path").alias("fork"), "ending"), "fork", "left").select(
            "fork", F.least("owner", "ending").alias("owner"))
        nodes = nodes.withColumn("fork", F.when(F.length("head") > 0, fork)).join(owner, "fork", "left").withColumn(
            "parent_conv_id", F.coalesce("parent_conv_id", "owner"))
    return nodes.select(*RESULT)


def conversation_trie(conversations: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """The trie of a table of turns (``conv_id``, ``turn``, ``role``, ``text``);
    see ``turn_sequences`` and ``sequence_trie``."""
    return sequence_trie(turn_sequences(conversations), most_turns)
