"""Encoding with piece spans, compared with the sentencepiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from gridpulse.llm import sentence_pieces
from gridpulse.llm.text import blocks

SIGNS = "ab é▁ \t\nñ中\U0001f600́<s></s>12 ﬁ①　.,  Çà½"
ODD_TEXTS = ["", " ", "  ", "▁", "▁▁ ▁", "a" * 3000, " " * 70 + "x  ", "<s> <0x0A>", "é é é "]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    chosen = random.Random(7)
    return ODD_TEXTS + ["".join(chosen.choices(SIGNS, k=chosen.randint(0, 30))) for _ in range(3000)]


def normalising_model(rule: str, strip: bool) -> bytes:
    """The plain model with a character map of the library's own."""
    proto = ModelProto.FromString(sentence_pieces.read_model())
    spec = NormalizerSpec.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = strip
    return proto.SerializeToString()


def encoded(model: bytes, texts: list[str]) -> list[tuple[str, list[tuple[int, int, int]], str]]:
    encoder, found = sentence_pieces.PieceEncoder(model), []
    for block in blocks(pa.array(texts), 5000):
        *columns, counts = encoder.encode(block)
        pieces = list(zip(*(c.tolist() for c in columns), strict=True))
        decoded = encoder.decode(columns[0], counts).to_pylist()
        for i, count in enumerate(counts.tolist()):
            found.append((texts[block.first + i], pieces[:count], decoded[i]))
            pieces = pieces[count:]
    return found


@pytest.mark.parametrize(("rule", "strip"), [("identity", False), ("nfkc", False), ("nmt_nfkc_cf", False), ("nmt_nfkc", True)])
def test_ids_spans_and_texts_equal_the_library(texts, rule, strip):
    model = normalising_model(rule, strip)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, pieces, decoded in encoded(model, texts):
        expected = library.encode(text, return_type="proto").pieces
        assert [p[0] for p in pieces] == [p.id for p in expected], text
        assert [p[1:] for p in pieces] == [(p.begin, p.end) for p in expected], text
        assert decoded == library.decode([p.id for p in expected]), text


def test_any_ids_decode_as_in_the_library():
    model = sentence_pieces.read_model()
    encoder, library = sentence_pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    chosen = random.Random(3)
    for _ in range(500):
        ids = chosen.choices([1, 2, 10, 130, 198, 230, 300, 5000, 28705, 28750, 259], k=6)
        flat = pa.array(ids, pa.int32()).to_numpy()
        assert encoder.decode(flat, pa.array([6]).to_numpy()).to_pylist() == [library.decode(ids)]


def test_tables_with_odd_rows(spark):
    model = sentence_pieces.read_model()
    rows = [(1, "two words", 5), (1, "two words", 5), (2, None, 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    result = sentence_pieces.encode_texts(docs, model)
    found = {(r.doc_id, tuple(r.ids), tuple(r.ends)) for r in result.collect()}
    assert result.count() == 4
    assert {(d, len(i), e[-1:]) for d, i, e in found} == {(1, 2, (9,)), (2, 0, ()), (None, 0, ())}
    texts = sentence_pieces.decode_texts(result, model).select("decoded").collect()
    assert sorted(r.decoded for r in texts) == ["", "", "two words", "two words"]
    assert sentence_pieces.encode_texts(docs.limit(0), model).collect() == []
