"""Exact byte-pair encoding without replaying the merges.

The encoding of a text's prefix ends in one token only. For every prefix, an
automaton over the vocabulary names the tokens that end there; the right one is
the token that is compatible with the last token of the prefix before it, which
means that the two, encoded together, stay two tokens. These last tokens are
back-pointers, which are followed from the end of the text to its start.

The text is first cut into pieces by the tokenizer's split pattern, as the merges
never cross its cuts. Pieces repeat, so each Python worker keeps the ids of those
that it has seen, in a store of bounded size.
"""

from __future__ import annotations

import functools
import json

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qanat.llm.text import in_parts

#: The split pattern of byte-level tokenizers.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose ids a worker keeps, and pairs of tokens that it has tested. Beyond that, it starts afresh.
KEPT_PIECES = KEPT_PAIRS = 150_000

ENCODED = "ids array<int>, decoded string"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a JSON tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        byte_of = byte_characters()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.token_bytes = {i: bytes(byte_of[c] for c in token)
                            for token, i in vocabulary.items() if token not in self.special}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left and right part
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        for i in vocabulary.values():
            if i in self.parts or len(self.token_bytes[i]) == 1:
                self.automaton.add_word(self.token_bytes[i].decode("latin-1"), (i, len(self.token_bytes[i])))
        self.automaton.make_automaton()
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None
        self.fitting: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart when their bytes are encoded together.

        The merges inside both tokens are undone from the latest to the earliest.
        The tokens stay apart unless the parts that touch could have merged before
        the merge just undone; of equal merges, the one further left comes first.
        """
        known = self.fitting.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.rank)
        while (fits := self.rank.get((a, b), before) >= before):
            of_a, of_b = self.parts.get(a), self.parts.get(b)
            if of_a is None and of_b is None:
                break
            if of_b is None or (of_a is not None and of_a[0] > of_b[0]):
                before, a = of_a[0], of_a[2]
            else:
                before, b = of_b[0] + 1, of_b[1]
        if len(self.fitting) >= KEPT_PAIRS:
            self.fitting.clear()
        self.fitting[left, right] = fits
        return fits

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece as little-endian 32-bit integers."""
        data = piece.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(data) + 1)  # for each prefix: last token, its length
        for end, token in self.automaton.iter(data):
            end += 1
            if last[end] is None:
                start = end - token[1]
                if not start or (last[start] and self.compatible(last[start][0], token[0])):
                    last[end] = token
        ids, end = [], len(data)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return np.array(ids[::-1], dtype="<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers. Special tokens in it keep their own id."""
        if self.cut_special is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._encode_plain(part)
                        for part in self.cut_special.split(text))

    def _encode_plain(self, text: str) -> bytes:
        known, out = self.pieces, []
        for piece in PIECES.findall(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= KEPT_PIECES:
                    known.clear()
                ids = self.encode_piece(piece)
                if len(piece) <= 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, made once in each Python process."""
    return BytePairEncoder(path)


def encode_texts(texts: pa.Array, path: str) -> pa.StructArray:
    """Ids and decoded text of each text; null is encoded as the empty text."""
    bpe = encoder(path)
    encoded = [bpe.encode(t) if t else b"" for t in texts.to_pylist()]
    values = np.frombuffer(b"".join(encoded), dtype="<i4")
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    decoded = [bpe.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(decoded, pa.string())],
        ["ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document and the text that they decode to.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a byte-level BPE file in JSON, which every executor can read. Returns
    doc_id, ids and decoded, one row per input row; a null or empty text has no ids.
    """
    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        return in_parts(lambda part: encode_texts(part, tokenizer), texts)

    return docs.select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.ids", "encoded.decoded")
