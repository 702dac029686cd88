"""Token counts of a unigram tokenizer, with shared work for shared prefixes.

A unigram tokenizer splits a piece of text so that the sum of its tokens' log
probabilities is highest. The best score of every prefix follows from those of
shorter prefixes. Pieces with the same beginning have the same scores there, so
the distinct pieces of a batch are put into a trie and each of its nodes is
scored once. The node where a piece ends has its number of tokens, which is
stored; a document's count is the sum over its pieces.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qanat.llm.text import in_parts

#: Stands for a space, which begins a piece.
SPACE = "▁"
#: How much less likely than the rarest token a character outside the vocabulary is.
UNKNOWN = 10.0
#: Pieces whose counts a worker keeps, and the characters of the longest. Beyond that number, it starts afresh.
KEPT_PIECES, KEPT_CHARACTERS = 300_000, 64


class UnigramCounter:
    """Counts tokens with a vocabulary of log probabilities; unknown characters count their UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self.counts: dict[str, int] = {}

    def learn(self, pieces: Iterable[str]) -> dict[str, int]:
        """Score a trie of pieces and return the count of each.

        Sorted pieces visit the trie depth first: what a piece shares with the one
        before is the path that is already scored, and only the rest is new.
        """
        counts = {}
        best: list[tuple[float, int]] = [(0.0, 0)]  # for each node of the path: score, tokens
        before = ""
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(piece, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(piece) + 1):
                best.append(self._score(piece, end, best))
            counts[piece] = best[-1][1]
            before = piece
        return counts

    def _score(self, piece: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        score, n = -math.inf, 0
        get = self.scores.get
        for start in range(max(0, end - self.longest), end):
            own = get(piece[start:end])
            if own is not None and best[start][0] + own > score:
                score, n = best[start][0] + own, best[start][1] + 1
        if piece[end - 1] not in self.scores and best[end - 1][0] + self.unknown > score:
            score, n = best[end - 1][0] + self.unknown, best[end - 1][1] + len(piece[end - 1].encode())
        return score, n

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; none for null."""
        if len(self.counts) > KEPT_PIECES:
            self.counts.clear()
        split = [pieces(t) for t in texts]
        new = self.learn(set().union(*split).difference(self.counts))
        counts = [sum(new[p] if p in new else self.counts[p] for p in own) for own in split]
        self.counts.update((p, n) for p, n in new.items() if len(p) <= KEPT_CHARACTERS)
        return counts


def pieces(text: str | None) -> list[str]:
    """Cut a text before every space. The first piece gets a space if it has none."""
    return [SPACE + p for p in text.replace(SPACE, " ").removeprefix(" ").split(" ")] if text else []


@functools.lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """Counter for a SentencePiece model, made once in each Python process.

    Such a vocabulary is ordered by frequency. The n-th token gets the log probability
    of Zipf's law, -log(n), up to a constant that is the same for all.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / n for n in range(1, len(tokens) + 1)))
    return UnigramCounter({t: -math.log(n) - total for n, t in enumerate(tokens, 1)})


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and n_tokens of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``model`` is the path of a
    SentencePiece file that every executor can read. A null or empty text has no
    tokens; repeated rows each get their count.
    """
    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return in_parts(lambda part: pa.array(counter(model).count(part.to_pylist()), pa.int64()), texts)

    return docs.select("doc_id", tokens("text").alias("n_tokens"))
