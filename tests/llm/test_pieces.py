import os
import random

import pytest

from trackpulse.llm.pieces import Pieces, decode_pieces, document_pieces, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file")


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def test_any_mix_of_characters_is_encoded_as_by_the_library(library):
    rng = random.Random(1)
    pool = [*"abcdetnosrIWTh .,\n0123é\x00", "the", "ing", " of", "漢", "🙂", "  ", "     ", "▁", "́", "и", "ст"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(5000)]
    texts += ["x" * 3000, "ab" * 500 + " " * 700 + "c", "-" * 999, "漢字" * 400, "".join(rng.choices("abcdeth", k=4000)), "", " "]
    with open(MODEL, "rb") as file:
        pieces = Pieces(file.read())
    ids = pieces.encode_batch(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [pieces.decode(i) for i in ids] == [text.replace("▁", " ") for text in texts]


def test_odd_rows_keep_their_columns(odd, library):
    result = encode_pieces(odd.withColumnRenamed("name", "pieces"), MODEL).collect()
    assert len(result) == odd.count() and all(r.round_trip == (r.text is not None) or r.text is None for r in result)
    assert all(r.pieces == library.encode(r.text or "") for r in result)


def test_a_table_of_ids_is_decoded(spark, odd, library):
    encoded = encode_pieces(odd, MODEL).withColumnRenamed("text", "before")
    decoded = decode_pieces(encoded, MODEL).collect()
    assert len(decoded) == odd.count() and all(r.text == (r.before or "") for r in decoded)
    ids = library.encode("some words")
    table = spark.createDataFrame([(1, ids, "old"), (2, None, "old"), (3, [None, *ids], "old")], "id int, ids array<int>, text string")
    assert [r.text for r in decode_pieces(table, MODEL, "ids").orderBy("id").collect()] == ["some words", "", "some words"]


def test_all_documents(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in document_pieces(spark, folder, MODEL).collect():
        assert r.round_trip and r.pieces == library.encode(given[r.doc_id])


def test_no_documents(odd):
    assert encode_pieces(odd.limit(0), MODEL).collect() == []
