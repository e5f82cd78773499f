import hashlib
from collections import defaultdict

from trackpulse.llm.line_copies import CuckooFilter, LineIndex, line_copies, line_key, remove_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def lowered(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(given):
    holders = defaultdict(list)
    for doc_id, text in given:
        for key in {lowered(line) for line in (text or "").split("\n")} if doc_id is not None else ():
            holders[key].append(doc_id)
    out = []
    for doc_id, text in given:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(lowered(line)) < 20
                or len(holders[lowered(line)]) < 3 or max(holders[lowered(line)]) == doc_id]
        out.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def got(df):
    return sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in df.collect())


COMMON = "A line that many documents have"


def test_repeated_lines_stay_in_the_last_document(make, odd):
    given = [(i, f"own {i}\n\t{COMMON}\r\nshort\n{COMMON.upper()} \n" + ("é" * 20 if i < 4 else "é" * 19)) for i in range(6)]
    given += [(None, COMMON), (10, None), (11, ""), (12, "short\nshort")]
    assert got(remove_repeated_lines(make(given))) == expected(given)
    assert got(remove_repeated_lines(odd)) == expected([(r.doc_id, r.text) for r in odd.collect()])


def test_other_columns_stay(odd):
    docs = odd.withColumnRenamed("name", "n_lines")
    result = remove_repeated_lines(docs)
    assert set(result.columns) == set(docs.columns) | {"n_dropped"}


def test_inserts_and_deletions_are_exact(make, spark):
    first, later = [(i, COMMON + f"\n{i}") for i in range(3)], [(i, COMMON + f"\n{i}") for i in range(3, 6)]
    index = LineIndex.of(make(first)).insert(make(later))
    assert [r.keeper for r in index.repeated.collect()] == [5]
    index = index.delete(spark.createDataFrame([(5,), (4,)], "doc_id long"))
    assert [r.keeper for r in index.repeated.collect()] == [3]
    assert got(remove_repeated_lines(make(first + later[:1]), index)) == expected(first + later[:1])
    index = index.delete(spark.createDataFrame([(0,), (3,)], "doc_id long"))
    assert index.repeated.collect() == []


def stored_filters(index):
    return {r.shard: CuckooFilter(table=bytes(r.content)) for r in index.filters.collect()}


def test_stored_filters_follow_insertions_and_deletions(make, spark):
    def holding(numbers, ids):
        return make([(i, "\n".join(f"a made-up line with the number {n}" for n in numbers)) for i in ids])

    def held(index):
        """Share of lines 0 to 299 and of 300 to 599 that the filters hold."""
        filters, found = stored_filters(index), []
        for n in range(600):
            key = line_key(f"a made-up line with the number {n}".encode())
            shard = int.from_bytes(key[:4], "little") * index.shards >> 32
            found.append(shard in filters and bool(filters[shard].contains([key])[0]))
        return sum(found[:300]) / 300, sum(found[300:]) / 300

    index = LineIndex.of(holding(range(300), range(3)), per_shard=100)
    assert index.shards == 4 and held(index)[0] == 1 and held(index)[1] < 0.02
    index = index.insert(holding(range(600), [3, 4]))       # the later lines have two holders
    assert held(index)[0] == 1 and held(index)[1] < 0.02
    index = index.insert(holding(range(300, 600), [5]))     # and now three, more than the filters had room for
    assert held(index) == (1, 1)
    for most_bytes in (1, 1 << 20):                         # filters sent one by one, or all at once
        rows = index.possibly_repeated(most_bytes).collect()
        assert len(rows) == 300 * 5 + 300 * 3 and len(set(rows)) == len(rows)
    index = index.delete(spark.createDataFrame([(0,), (1,), (2,)], "doc_id long"))
    assert held(index)[0] < 0.02 and held(index)[1] == 1
    assert index.repeated.count() == 300
    index = index.delete(spark.createDataFrame([(5,)], "doc_id long"))
    assert held(index) == (0, 0) and index.possibly_repeated().count() == 0


def test_filter_holds_what_was_inserted():
    keys = [hashlib.blake2b(str(i).encode(), digest_size=16).digest() for i in range(3000)]
    held = CuckooFilter(2000)
    assert held.insert(keys[:2000]) and held.contains(keys[:2000]).all()
    assert held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01
    assert not CuckooFilter(100).insert(keys)


def test_all_documents(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        given = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()]
        want = sorted((d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, k in expected(given))
        assert sorted((str(r[0]), *r[1:]) for r in line_copies(spark, f"{data_dir}/{folder}").collect()) == want


def test_no_documents(odd):
    assert remove_repeated_lines(odd.limit(0)).collect() == []
