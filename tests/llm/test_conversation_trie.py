import hashlib
import random
import re
from collections import defaultdict

from trackpulse.llm.conversation_trie import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, head string, words int"


def expected(turns):
    """Every node from all prefixes of all conversations."""
    convs = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(set)
    for conv_id, rows in convs.items():
        path = tuple(r[2:] for r in sorted(rows))
        ends[path].add(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                    hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, turns, most_turns):
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], COLUMNS).repartition(3)
    got = sorted((tuple(r) for r in conversation_trie(df, most_turns).collect()), key=str)
    assert got == expected(turns)


def test_nodes_equal_brute_force_with_and_without_bursts(spark):
    rng = random.Random(3)
    turns = [(conv_id, turn, "user" if turn % 2 else "system", f"says  {rng.choice('aab')}\nand more")
             for conv_id in range(60) for turn in range(rng.randrange(1, 8))]
    turns += [(conv_id, turn, "user", "one opening") for conv_id in range(70, 90) for turn in range(5)]
    for most_turns in (100_000, 40, 1):
        check(spark, turns, most_turns)


def test_nulls_ties_and_long_conversations(spark):
    # Made-up turns: missing values, equal numbers, repeated rows and a long conversation.
    turns = [(1, 0, None, None), (1, None, "user", "first"), (2, 0, "", ""), (2, None, "user", "first"),
             (None, 0, "user", "no conversation"), (-5, 1, "a", "b"), (-5, 1, "a", "a"), (-5, 1, "a", "a"),
             (3, 0, "a:b", "c"), (4, 0, "a", "b:c")]
    turns += [(9, turn, "user", str(turn % 3)) for turn in range(300)]
    check(spark, turns, 4)


def test_no_conversations_give_no_nodes(spark):
    check(spark, [], 10)
