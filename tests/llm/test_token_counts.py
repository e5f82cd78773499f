import os

import pytest

from trackpulse.llm.token_counts import ChunkLengths, count_tokens, document_token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")


def expected(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_of_odd_texts_equal_the_library(odd):
    given = odd.select("doc_id", "text").collect()
    got = sorted(tuple(r) for r in count_tokens(odd.filter("doc_id is not null"), VOCABULARY).collect())
    want = sorted((r.doc_id, len((r.text or "").encode()), n, n > 2048)
                  for r, n in zip(given, expected([r.text for r in given])) if r.doc_id is not None)
    assert got == want


def test_counts_of_all_documents_equal_the_library(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = dict(zip([r.doc_id for r in given], expected([r.text for r in given])))
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, folder, VOCABULARY).collect()} == want


def test_any_mix_of_characters_counts_as_in_the_library():
    import random

    rng = random.Random(3)
    pool = list("abcAB'stSTREve 09.,%$ \n\té") + ["́", "Σ", "ς", "ﬁ", "²", "\x1f", "\xa0", "\x85", "İ", "한", "🙂", "ª", "µ"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(3000)]
    with open(VOCABULARY, encoding="utf-8") as file:
        assert ChunkLengths(file.read()).count(texts) == expected(texts)


def test_no_documents(odd):
    assert count_tokens(odd.limit(0), VOCABULARY).collect() == []
