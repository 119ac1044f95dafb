"""Byte-pair encoding against the tokenizer library and against plain merging."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [None, "", "  ", "Don't STOP,  we'll see\n\n it  ", "x <|endoftext|>  y<|endoftext|>", "ΟΔΟΣ İ é́ ≯",
         "a\x1cb \x85 c d​e", "漢字かな交じり文。" * 200, "ab" * 4000, "word " * 3000, "½ Ⅷ ４ 12345 \U0001F600!?"]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", FILES)
def test_ids_and_text_match_the_library(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "BLOCK", 500)
    model, expected = bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), library(name)
    chance = random.Random(3)
    parts = [" ", "\n", "e", "th", "é", "́", "ß", "'s", "9", "!", "中", "\U0001F600", "Ing", "<|endoftext|>"]
    made_up = ["".join(chance.choices(parts, k=chance.randrange(1, 900))) for _ in range(150)]
    for text in [t or "" for t in TEXTS] + made_up:
        ids = expected.encode(text, add_special_tokens=False).ids
        packed = model.encode(text)
        assert list(memoryview(packed).cast("I")) == ids, text[:60]
        assert model.decode(packed) == expected.decode(ids, skip_special_tokens=False)


def test_columns_hold_one_result_for_each_row(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, ids string")
    out = df.select("id", bpe.encode(F.col("text"), FILES[1]).alias("packed")).withColumn(
        "back", bpe.decode(F.col("packed"), FILES[1]))
    for row in out.collect():
        assert row["back"] == (TEXTS[row["id"]] or "")
    assert df.limit(0).select(bpe.encode(F.col("text"), FILES[0])).collect() == []
    assert df.limit(1).select(bpe.decode(F.lit(None).cast("binary"), FILES[0])).first()[0] is None


def test_half_a_character_decodes_to_a_replacement(spark):
    model = bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    packed = model.encode("\U0001F600\U0001F600")
    for cut in range(0, len(packed), 4):
        ids = list(memoryview(packed[:cut]).cast("I"))
        assert model.decode(packed[:cut]) == library(FILES[1]).decode(ids, skip_special_tokens=False)


def random_rules(chance, letters, count):
    tokens, rules = list(letters), []
    while len(rules) < count:
        pair = chance.choice(tokens), chance.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            tokens.append("".join(pair))
            rules.append(pair)
    return tokens, rules


def test_lookahead_suffices_for_random_rules():
    """Tokens that end further back than the lookahead never change as text is added."""
    chance, moved = random.Random(8), 0
    for _ in range(150):
        tokens, rules = random_rules(chance, "abc", chance.randrange(1, 25))
        ahead = bpe.sufficient_lookahead(rules)
        vocab = {c: i for i, c in enumerate(bpe.byte_alphabet())}
        vocab |= {t: 256 + i for i, t in enumerate(tokens[3:])}
        machine = bpe.Transducer(vocab, rules)
        text = "".join(chance.choices("abc", k=60)).encode()

        def borders(n):
            ends, at = set(), 0
            for t in machine.merge([machine.inner[b] for b in text[:n]]):
                ends.add(at := at + machine.size[t])
            return ends

        for n in range(1, 60):
            short, long = borders(n), borders(n + 1)
            last = max((b for b in range(n) if (b in short) != (b in long)), default=n)
            first = min((b for b in range(n) if (b in short) != (b in long)), default=n)
            moved = max(moved, n - first)
            assert n - first <= ahead or last == n
        whole = machine.merge([machine.inner[b] for b in text])
        machine.window = machine.lookahead + 9
        assert list(machine.encode(text)) == whole
    assert moved > 4


def test_rules_out_of_order_have_no_lookahead():
    assert bpe.sufficient_lookahead([("ab", "c"), ("a", "b")]) == math.inf
