"""Token counts of whole texts under a given tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import portions, stretches
from tablekit.tables import load

# Bytes of text handed to the tokenizer at once.
BATCH_BYTES = 2_000_000
# Bytes of pieces whose counts a worker remembers, and characters of the longest among them.
REMEMBERED, LONGEST = 60_000_000, 64
# A byte-level BPE never merges across the last blank before a visible character, nor from
# a sign, other than the apostrophe of a contraction, to a letter or digit behind it.
BOUNDARY = re.compile(r" (?=\S)")
LOOSE_BLANK = re.compile(r" (?!\S)")
BEHIND_SIGN = re.compile(r"(?<=[^\w\s'])(?=[^\W_])")


class Counter:
    """Counts tokens of texts with one tokenizer, lengths only."""

    def __init__(self, path: str):
        self.seen: dict[str, int] = {}
        self.held = 0
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.lengths = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.split = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self.lengths = lambda texts: [
            len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec.get("pre_tokenizer") or {}
        self.split = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                      and not before.get("add_prefix_space") and not spec.get("normalizer")
                      and not any(" " in t["content"] or t["lstrip"] or t["rstrip"]
                                  or t["single_word"] for t in spec["added_tokens"]))
        self.special = [t["content"] for t in spec["added_tokens"]]

    def batched(self, texts: list[str]) -> Iterator[int]:
        """Lengths of ``texts``, encoded in batches of about :data:`BATCH_BYTES`."""
        batch, held = [], 0
        for text in texts:
            batch.append(text)
            held += len(text.encode())
            if held >= BATCH_BYTES:
                yield from self.lengths(batch)
                batch, held = [], 0
        if batch:
            yield from self.lengths(batch)

    def pieces(self, text: str) -> list[str]:
        """Parts of ``text`` that are encoded by themselves. One that starts with a blank
        stands for what follows it, any other for itself with a blank before it."""
        pieces = text.split(" ") if LOOSE_BLANK.search(text) is None else BOUNDARY.split(text)
        pieces[0] = " " + pieces[0]
        if max(map(len, pieces)) <= LONGEST:
            return pieces
        out = []
        for piece in pieces:
            parts = BEHIND_SIGN.split(piece) if len(piece) > LONGEST and not any(
                s in piece for s in self.special) else [piece]
            out += [parts[0], *(" " + p for p in parts[1:])]
        return out

    def count(self, texts: list[str]) -> list[int]:
        if not self.split:
            return list(self.batched(texts))
        if len(texts) == 1:  # which may be very long
            return [sum(self.count_pieces([s])[0] for s in stretches(texts[0], BATCH_BYTES))]
        return self.count_pieces(texts)

    def count_pieces(self, texts: list[str]) -> list[int]:
        if self.held > REMEMBERED:
            self.seen.clear()
            self.held = 0
        seen, cut = self.seen, [self.pieces(t) for t in texts]
        new = list({p for pieces in cut for p in pieces if p not in seen})
        seen.update(zip(new, self.batched([p[1:] if p[0] == " " else " " + p for p in new])))
        counts = [sum(map(seen.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST:
                del seen[piece]
            else:
                self.held += 100 + sys.getsizeof(piece)
        return counts


@functools.cache
def counter(path: str) -> Counter:
    return Counter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text, without begin, end or padding tokens; NULL counts 0.

    ``tokenizer`` is a ``.json`` or ``.model`` file; a relative name is looked up in the
    folder that TOKENIZER_DIR names on the executors. Only lengths leave the tokenizer.

    Under a byte-level tokenizer, texts are cut at places that no token can span: before
    blanks, and in long stretches without them behind signs. Short pieces are encoded once
    and remembered, so a very long text needs no more memory than many short ones; only a
    run of letters is encoded as a whole, however long. Other tokenizers get whole texts.
    """
    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)).count
        for batch in batches:
            for texts in portions(batch, BATCH_BYTES):
                yield pa.array(count([t or "" for t in texts.to_pylist()]), pa.int64())

    return lengths(text)


def count_document_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds ``limit`` tokens."""
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, flagging those beyond a context of 512 tokens."""
    return count_document_tokens(load(spark, folder, "documents", "doc_id", "text"),
                                 "byte_bpe_50k.json", 512)
