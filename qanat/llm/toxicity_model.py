"""A small recurrent classifier for windows of words, trained and run in numpy.

Every word enters as the embedding of the word itself, if training saw it often,
and the mean embedding of its character trigrams, which also covers new spellings.
A gated recurrent layer reads the window in both directions, attention pools its
states, and a logistic unit scores the pool. A text is as toxic as its most toxic
window, and the windows overlap, so that no passage is only seen in halves.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np

from qanat.llm.text import alphanumeric_words

WINDOW, STRIDE = 32, 16
#: Sizes of the embeddings, the hidden state of one direction, and the hashed trigrams.
EMBEDDING, HIDDEN, TRIGRAMS = 16, 8, 1 << 13
#: A word gets an embedding of its own if so many training texts have it.
FREQUENT = 5

Arrays = dict[str, np.ndarray]


def reading(text: str | None) -> list[bytes]:
    """The words of a text; a word repeated in a row is read once, as repetition proves nothing."""
    return [word for word, _ in groupby(alphanumeric_words(text))]


def trigram_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words, ends marked by a space, and where each word's begin."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    keep = data[1:-1] != 0x20  # a trigram belongs to the word around its middle
    lengths = np.array([len(w) for w in words])
    return (codes[keep] >> np.uint32(19)).astype(np.int64), np.concatenate([[0], np.cumsum(lengths)[:-1]])


def windows(length: int) -> np.ndarray:
    """Starts of the overlapping windows that cover ``length`` words."""
    return np.arange(0, max(1, length - WINDOW + STRIDE), STRIDE)


class WindowClassifier:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, frequent: list[bytes], seed: int = 7):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.frequent = {w: i for i, w in enumerate(frequent, 1)}
        self.p: Arrays = {
            "word": weights(len(frequent) + 1, EMBEDDING) * 0.1, "gram": weights(TRIGRAMS, EMBEDDING) * 10,
            "x": weights(2, 2 * EMBEDDING, 3 * HIDDEN), "xb": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "h": weights(2, HIDDEN, 3 * HIDDEN), "look": weights(2 * HIDDEN, 1), "out": weights(2 * HIDDEN, 1),
            "bias": np.zeros(1, np.float32)}

    # Words

    def lean(self, texts: list[list[bytes]], labels: np.ndarray) -> None:
        """Start one component of the embeddings from how much more often toxic texts have a word or trigram.

        The counts are smoothed, so what few texts have starts near zero. Few labels
        then go a long way, as training need not find the telling words first.
        """
        seen = {"word": np.zeros((2, len(self.p["word"]))), "gram": np.zeros((2, TRIGRAMS))}
        for words, label in zip(texts, labels, strict=True):
            distinct = list(set(words))
            seen["gram"][label, np.unique(trigram_rows(distinct)[0])] += 1
            seen["word"][label, [self.frequent.get(w, 0) for w in distinct]] += 1
        share = labels.mean()
        for name, n in seen.items():
            toxic, clean = (n[1] + 4 * share) / share, (n[0] + 4 * (1 - share)) / (1 - share)
            self.p[name][:, 0] = np.log(toxic / clean)
        self.p["word"][0, 0] = 0

    def embed(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Input vector of each distinct word, and what ``learn`` needs to pass a gradient back."""
        own = np.array([self.frequent.get(w, 0) for w in words])
        grams, starts = trigram_rows(words)
        counts = np.diff(np.r_[starts, len(grams)])
        mean = np.add.reduceat(self.p["gram"][grams], starts, axis=0) / counts[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][own], mean], axis=1), (own, grams, counts)

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions: (2, words + 1, gates); the last row is padding."""
        gates = inputs @ self.p["x"] + self.p["xb"]
        return np.concatenate([gates, np.zeros_like(gates[:, :1])], axis=1)

    # Windows

    def forward(self, gates: np.ndarray, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logit of each row of ``ids``, which index ``gates``; -1 is padding at the end of a row."""
        n, steps = ids.shape
        both = np.stack([ids, ids[:, ::-1]])
        real = (both >= 0).astype(np.float32)[..., None]
        h = np.zeros((2, n, HIDDEN), np.float32)
        states, tape = np.empty((2, steps, n, HIDDEN), np.float32), []
        side = np.arange(2)[:, None]
        full = bool(real.all())
        for t in range(steps):
            x = gates[side, both[:, :, t]]
            u = h @ self.p["h"]
            zr = np.tanh((x[..., :2 * HIDDEN] + u[..., :2 * HIDDEN]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN:] + r * u[..., 2 * HIDDEN:])
            if keep:
                tape.append((h, z, r, new, u[..., 2 * HIDDEN:]))
            step = (1 - z) * (new - h)
            h = h + (step if full else step * real[:, :, t])
            states[:, t] = h
        # Both directions at the same word, side by side: (windows, steps, 2 * hidden).
        seen = np.concatenate([states[0], states[1, ::-1]], axis=2).transpose(1, 0, 2)
        look = (seen @ self.p["look"])[..., 0]
        look = np.where(ids >= 0, look, -np.inf) if not full else look
        look = np.exp(look - look.max(axis=1, keepdims=True))
        look /= look.sum(axis=1, keepdims=True)
        pool = (look[:, None] @ seen)[:, 0]
        return (pool @ self.p["out"])[:, 0] + self.p["bias"], (both, real, tape, seen, look, pool)

    def backward(self, gates: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[Arrays, np.ndarray]:
        """Gradients of the layers and of ``gates``, from that of the logits."""
        both, real, tape, seen, look, pool = kept
        p, steps = self.p, both.shape[2]
        g = {"out": pool.T @ slope[:, None], "bias": slope.sum(keepdims=True), "h": np.zeros_like(p["h"])}
        d_pool = slope[:, None] * p["out"].T
        d_seen = look[..., None] * d_pool[:, None]
        d_look = (seen @ d_pool[..., None])[..., 0]
        d_look = look * (d_look - (look * d_look).sum(axis=1, keepdims=True))
        g["look"] = (seen * d_look[..., None]).sum(axis=(0, 1))[:, None]
        d_seen += d_look[..., None] * p["look"][:, 0]
        d_states = np.stack([d_seen[..., :HIDDEN], d_seen[:, ::-1, HIDDEN:]])
        d_gates, d_h, side = np.zeros_like(gates), np.zeros((2, len(slope), HIDDEN), np.float32), np.arange(2)[:, None]
        for t in range(steps - 1, -1, -1):
            h, z, r, new, u = tape[t]
            d_h = d_h + d_states[:, :, t]
            d_step = d_h * real[:, :, t]
            d_new = d_step * (1 - z) * (1 - new * new)
            d_z = d_step * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=2)
            np.add.at(d_gates, (side, both[:, :, t]), np.concatenate([d_z, d_r, d_new], axis=2))
            g["h"] += h.transpose(0, 2, 1) @ d_u
            d_h = d_h - d_step * (1 - z) + d_u @ p["h"].transpose(0, 2, 1)
        return g, d_gates[:, :-1]

    def gradients(self, words: list[bytes], ids: np.ndarray, labels: np.ndarray) -> tuple[float, Arrays]:
        """Mean logistic loss of labelled windows and its gradient for every parameter."""
        inputs, (own, grams, counts) = self.embed(words)
        gates = self.project(inputs)
        logits, kept = self.forward(gates, ids, keep=True)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        slope = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
        g, d_gates = self.backward(gates, kept, slope)
        g["xb"] = d_gates.sum(axis=1, keepdims=True)
        g["x"] = inputs.T @ d_gates
        d_inputs = (d_gates @ self.p["x"].transpose(0, 2, 1)).sum(axis=0)
        g["word"], g["gram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["gram"])
        np.add.at(g["word"], own, d_inputs[:, :EMBEDDING])
        np.add.at(g["gram"], grams, np.repeat(d_inputs[:, EMBEDDING:] / counts[:, None], counts, axis=0))
        return loss, g

    # Texts

    def score(self, texts: list[str | None], words_at_once: int = 1 << 16) -> np.ndarray:
        """Probability of each text's most toxic window; 0 for a text without words."""
        scores, waiting, n_words = np.zeros(len(texts)), [], 0
        for i, text in enumerate(texts):
            if words := reading(text):
                waiting.append((i, words))
                n_words += len(words)
            if waiting and (n_words >= words_at_once or i == len(texts) - 1):
                scores[[i for i, _ in waiting]] = self._score([w for _, w in waiting])
                waiting, n_words = [], 0
        if waiting:
            scores[[i for i, _ in waiting]] = self._score([w for _, w in waiting])
        return scores

    def _score(self, texts: list[list[bytes]]) -> np.ndarray:
        logits, owner = self.window_logits(texts)[:2]
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logits, starts), -50, 50).astype(float)))

    def window_logits(self, texts: list[list[bytes]], at_once: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Logits, text numbers and word ids of all windows of texts that have words, and the distinct words."""
        place = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        distinct = list(place)
        gates = np.concatenate([self.project(self.embed(distinct[i:i + 65536])[0])[:, :-1]
                                for i in range(0, len(distinct), 65536)]
                               + [np.zeros((2, 1, 3 * HIDDEN), np.float32)], axis=1)
        ids, owner = [], []
        for k, words in enumerate(texts):
            own = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            starts = windows(len(words))
            own = np.concatenate([own, np.full(int(starts[-1]) + WINDOW - len(own), -1)])
            ids.append(np.lib.stride_tricks.sliding_window_view(own, WINDOW)[starts])
            owner.append(np.full(len(starts), k))
        ids = np.concatenate(ids)
        logits = np.concatenate([self.forward(gates, ids[i:i + at_once])[0] for i in range(0, len(ids), at_once)])
        return logits, np.concatenate(owner), ids, distinct


def train(texts: list[str | None], labels: list[int], steps: int = 240, batch: int = 128, seed: int = 7) -> WindowClassifier:
    """Fit the network to labelled texts.

    A label holds for a text, not for each of its windows. So every step scores all
    windows of its texts and learns from the highest one of each text: for a clean
    text the hardest one, for a toxic text the one that is the reason. In the first
    epochs it learns from windows at random, as the scores say nothing yet.
    """
    rows = [(w, y) for w, y in ((reading(t), y) for t, y in zip(texts, labels, strict=True)) if w]
    spread = Counter(w for words, _ in rows for w in set(words))
    model = WindowClassifier(sorted(w for w, n in spread.items() if n >= FREQUENT), seed)
    if len({y for _, y in rows}) < 2:  # nothing to tell apart
        model.p["out"][:], model.p["bias"][:] = 0, 10 if rows and rows[0][1] else -10
        return model
    model.lean([words for words, _ in rows], np.array([y for _, y in rows]))
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    toxic = np.flatnonzero([y for _, y in rows])
    clean = np.flatnonzero([not y for _, y in rows])
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 2)])
        y = np.array([rows[i][1] for i in chosen], dtype=np.float32)
        words = [rows[i][0] for i in chosen]
        if step <= steps // 4:
            words = [w[s:s + WINDOW] for w in words for s in [int(rng.integers(max(1, len(w) - WINDOW // 2)))]]
        logits, owner, ids, distinct = model.window_logits(words)
        order = np.lexsort((-logits, owner))
        best = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        used = np.unique(ids[best])
        used = used[used >= 0]
        renumbered = np.where(ids[best] >= 0, np.searchsorted(used, ids[best]), -1)
        _, g = model.gradients([distinct[i] for i in used], renumbered, y)
        rate = 0.01 * min(1, step / 20) * (1 - 0.9 * step / steps)
        for k, v in g.items():
            first[k] += 0.1 * (v - first[k])
            second[k] += 0.001 * (v * v - second[k])
            model.p[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                           / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model
