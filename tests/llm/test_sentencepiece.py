"""Encoding equals the model's own library; decoding gives the text back."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitlane.llm.jobs import read_model
from pitlane.llm.sentencepiece_fst import PieceTransducer, encode_texts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model()


def made_up_texts(n: int) -> list[str]:
    """Random characters for the tests: spaces, marks, control and rare characters among them."""
    rnd = random.Random(2)
    letters = " ▁ ab.,\n\t\0éß日ญ🙂12thein ﬁ<0x>\\/=_-'s"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(60))) for _ in range(n)]
    return [*texts, "", " ", "  ", "a" * 5000, "<0x0A> <s> </s>", "don't stop, (really)... x=\"y\";", "=" * 333]


def test_paths_equal_the_library(model):
    machine, library = PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in made_up_texts(3000):
        ids = machine.encode(text)
        assert ids == library.encode(text), repr(text)
        assert machine.decode(ids) == library.decode(ids) == text.replace("▁", " ")


def test_documents_round_trip(spark, model):
    texts = [None, *made_up_texts(40)]
    rows = [(i % 30, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, encoded string").repartition(3)
    out = encode_texts(docs, model).select("row.text", F.col("encoded")).collect()
    assert len(out) == len(texts)
    assert all(e["decoded"] == (t or "").replace("▁", " ") for t, e in out)
    assert all((e["token_ids"] == []) == (not t) for t, e in out)
    assert encode_texts(docs.limit(0), model).count() == 0
