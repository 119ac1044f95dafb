"""Byte-pair encoding and decoding of whole texts as streams with bounded memory."""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import math
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import Remembered, portions, stretches
from tablekit.tables import load

# White space as Unicode defines it; Python's own class holds four separators more.
SPACES = r"\t-\r \x85\xa0  -     　"
# Byte-level tokenizers keep the blank before a word, the others drop white space.
WITH_BLANKS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WITHOUT_BLANKS = re.compile(rf"[^{SPACES}]+")
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters, ids and symbols handled at once.
BLOCK, STEP = 1 << 20, 1024
# Bytes of texts whose results leave a worker at once, and of words whose ids it remembers.
PORTION, REMEMBERED = 1 << 22, 80_000_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a vocabulary file: printable bytes for
    themselves, the others in turn for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], size=len) -> float:
    """How far behind a token border text can still move it, at most.

    New text at the end changes a token before it only by a merge across their border.
    The border of the changed stretch then lies before that token, where only a merge of
    a later rule can cross it, whose right half starts with the token. The longest such
    chain over the rules, in their order, is the answer. It is infinite if a rule needs a
    token that only a later one makes, since rules then don't apply in order.
    """
    first_half: dict[str, str] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        if any(size(t) > 1 and t not in first_half for t in (left, right)) \
                or left + right in first_half:
            return math.inf
        part, furthest = right, 0
        while part is not None:
            furthest = max(furthest, reach.get(part, 0))
            part = first_half.get(part)
        reach[left] = max(reach.get(left, 0), size(left) + furthest)
        first_half[left + right] = left
    return max(reach.values(), default=0)


class Transducer:
    """Turns the bytes of a word into tokens, each as soon as nothing can change it."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        def size(token: str) -> int:
            return len(token) - len(suffix) if suffix and token.endswith(suffix) else len(token)

        alphabet = byte_alphabet()
        self.inner = [vocab[c] for c in alphabet]
        self.last = [vocab[c + suffix] for c in alphabet]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.size = {i: size(t) for t, i in vocab.items()}
        self.lookahead = sufficient_lookahead(merges, size)
        self.window = self.lookahead + max(STEP, *self.size.values())

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the rules to some symbols, the earliest rule first and from left to right."""
        rank, n = self.rank, len(ids)
        heap = [(rule, i) for i, rule in enumerate(map(rank.get, zip(ids, ids[1:])))
                if rule is not None]
        if not heap:
            return ids
        heapq.heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while heap:
            rule, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or rank.get((ids[i], ids[j])) != rule:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.made[rule], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rule := rank.get((ids[i], ids[k]))) is not None:
                    heapq.heappush(heap, (rule, i))
            if (k := before[i]) >= 0 and (rule := rank.get((ids[k], ids[i]))) is not None:
                heapq.heappush(heap, (rule, k))
        return [t for t in ids if t >= 0]

    def encode(self, word: bytes) -> Iterator[int]:
        start = 0
        while len(word) - start > self.window:
            stop = start + self.window
            for token in self.merge([self.inner[b] for b in word[start:stop]]):
                if start + self.size[token] > stop - self.lookahead:
                    break
                yield token
                start += self.size[token]
        if word:
            yield from self.merge([*[self.inner[b] for b in word[start:-1]], self.last[word[-1]]])


def lower(text: str) -> str:
    """Each character in lower case by itself, also a sigma at the end of a word."""
    return text.replace("Σ", "σ").lower()


class Tokenizer:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        changes = spec["normalizer"] or {}
        changes = changes.get("normalizers", [changes] if changes else [])
        self.changes = [{"NFC": functools.partial(unicodedata.normalize, "NFC"), "Lowercase": lower}[c["type"]]
                        for c in changes if c["type"] != "Replace"]
        drops_blanks = steps[0]["type"] == "Split"
        known = model["type"] == "BPE" and steps[-1]["type"] == "ByteLevel" \
            and not steps[-1]["add_prefix_space"] and not model.get("ignore_merges") \
            and steps[-1]["use_regex"] != drops_blanks and len(steps) == 1 + drops_blanks \
            and all(drops_blanks and c["pattern"] == {"Regex": r"\s+"} and c["content"] == " "
                    for c in changes if c["type"] == "Replace") \
            and (not drops_blanks or steps[0]["behavior"] == "Removed" and steps[0]["invert"]) \
            and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in spec["added_tokens"]) \
            and (spec["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        if not known:
            raise ValueError(f"{path}: no byte-pair tokenizer of a known form")
        self.pieces = WITHOUT_BLANKS if drops_blanks else WITH_BLANKS
        self.words = regex.compile(steps[0]["pattern"]["Regex"] if drops_blanks else BYTE_LEVEL)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.marker = re.compile("(" + "|".join(map(re.escape, self.special) or ["(?!)"]) + ")")
        tokens = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.joined = spec["decoder"] is None
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.text = {i: t if self.joined else bytes(byte[c] for c in t)
                     if all(c in byte for c in t) else t.encode() for t, i in tokens.items()}
        self.word_ids = Remembered(self.encode_word, REMEMBERED)
        self.piece_ids = Remembered(self.encode_piece, REMEMBERED)

    def encode_word(self, word: str) -> bytes:
        ids = [*self.transducer.encode(word.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_piece(self, piece: str) -> bytes:
        for change in self.changes:
            piece = change(piece)
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of the tokens of ``text``, four bytes each with the lowest first."""
        out = []
        for i, part in enumerate(self.marker.split(text)):
            if i % 2:
                out.append(self.special[part])
                continue
            for stretch in stretches(part, BLOCK):
                out.append(b"".join(map(self.piece_ids.__getitem__, self.pieces.findall(stretch))))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids. Bytes that form no character give U+FFFD. Without a
        decoder in the tokenizer file, the tokens stand as they are, with blanks between."""
        ids = memoryview(packed).cast("I")
        if self.joined:
            return " ".join(map(self.text.__getitem__, ids))
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), BLOCK):
            out.append(state.decode(b"".join(map(self.text.__getitem__, ids[start:start + BLOCK]))))
        return "".join([*out, state.decode(b"", final=True)])


@functools.cache
def tokenizer_at(path: str) -> Tokenizer:
    return Tokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of each whole text as binary, four bytes an id with the lowest first, the
    form in which training data is stored. NULL counts as empty text.

    ``tokenizer`` is a ``.json`` file of a byte-pair tokenizer; a relative name is looked
    up in the folder that TOKENIZER_DIR names on the executors. Special tokens are added
    to no text, but recognised where a text spells them out.

    A word of any length is read through a window: a token leaves it once the text behind
    it is longer than the lookahead that the merge rules can ever need.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = tokenizer_at(tokenizer)
        for batch in batches:
            for texts in portions(batch, PORTION):
                yield pa.array([model.encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of each row of packed ids, special tokens included; NULL stays NULL."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = tokenizer_at(tokenizer)
        for batch in batches:
            for rows in portions(batch, PORTION):
                yield pa.array([None if r is None else model.decode(r) for r in rows.to_pylist()],
                               pa.string())

    return text(ids)


def run_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text they decode to."""
    tokenizer = "word_bpe_49k.json"
    docs = load(spark, folder, "documents", "doc_id", "text")
    encoded = docs.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))
