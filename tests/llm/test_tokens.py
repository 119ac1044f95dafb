"""Token counts of texts that are hard to cut, against the tokenizer library."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import tokens

CHINESE = "".join(chr(0x4e00 + i * i % 4000) + "。，、"[i % 3:][:i % 7 == 0] for i in range(30000))
TEXTS = [None, "", " ", CHINESE, "it's,we'll_do(x)'s.½" * 90, "a<|endoftext|>b!" * 80, "word  " * 2000, "x" * 5000,
         "plain words " * 900 + CHINESE[:900]]


@pytest.mark.parametrize("batch", [2_000_000, 3000])
def test_texts_without_blanks(spark, monkeypatch, batch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", batch)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model, counter = Tokenizer.from_file(path), tokens.Counter(path)
    for text in TEXTS:
        assert counter.count([text or ""]) == [len(model.encode(text or "", add_special_tokens=False).ids)]
    assert max(map(len, counter.seen)) <= tokens.LONGEST


def test_memory_is_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 20_000)
    counter = tokens.Counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for start in range(0, 20000, 500):
        counter.count([" ".join(map(str, range(start, start + 50)))])
        assert counter.held < 20_000 + 50 * 200
        assert len(counter.seen) < 300


def test_empty_tables_and_repeated_rows(spark):
    df = spark.createDataFrame([(i % 2, t, 1) for i, t in enumerate(TEXTS * 2)], "doc_id int, text string, n_tokens int")
    out = tokens.count_document_tokens(df.repartition(3), "byte_bpe_50k.json", 512)
    assert out.count() == len(TEXTS) * 2
    assert out.where("n_bytes = 0 AND n_tokens <> 0").isEmpty()
    assert tokens.count_document_tokens(df.limit(0), "piece_bpe_32k.model", 512).collect() == []
    assert df.select(tokens.token_count(F.col("text"), "piece_bpe_32k.model").alias("n")).where("n > 0").count() > 8
