"""Score texts for toxicity with a bidirectional gated recurrent network over words and characters.

A text is read in windows of 32 words, each starting 16 after the one before, to its very
end. A word enters as its own vector (if training has seen it) plus the mean vector of its
character triples and quintuples, so unseen forms of a word still tell. Two gated recurrent
units read the window from both ends, attention weighs their states, and a logistic unit
gives the window's score. A text scores as its worst window.

Training is plain numpy on the driver, over a bounded sample of labelled texts
(`sample` of each class, by hash of the id). The first rounds learn from random windows of
each text, later ones from its worst window, since only some windows of a toxic text are
toxic. Scoring is spread over the table; the model's size doesn't depend on the corpus.

Defined results: null and empty texts are one window of padding and get a score as well.
Without labels of both classes in the sample, every text scores 0.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.session import materialize

SPAN, STEP = 32, 16
EMBED, HIDDEN = 12, 8
LONGEST = 24
GRAMS = (3, 5)
GRAM_ROWS = 1 << 14
CACHED_WORDS = 300_000
WORD = re.compile(rf"\w{{1,{LONGEST}}}")


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the character table for each word, and which of them count."""
    codes = np.zeros((len(words), LONGEST + 2), np.uint32)
    codes[:, 1:-1] = np.array(words, f"U{LONGEST}").view(np.uint32).reshape(len(words), LONGEST)
    size = np.count_nonzero(codes, axis=1)
    codes[:, 0] = 1
    codes[np.arange(len(words)), size + 1] = 2
    rows, counts = [], []
    for n in GRAMS:
        total = np.zeros((len(words), LONGEST + 3 - n), np.uint32)
        for k in range(n):
            total = (total ^ codes[:, k : k + total.shape[1]]) * np.uint32(0x9E3779B1)
            total ^= total >> np.uint32(15)
        rows.append((total + np.uint32(n)) % np.uint32(GRAM_ROWS))
        counts.append(np.arange(total.shape[1])[None, :] < np.maximum(size + 3 - n, 1)[:, None])
    return np.concatenate(rows, axis=1), np.concatenate(counts, axis=1)


def _windows(n: int) -> np.ndarray:
    """Word positions of each window of a text with n words; -1 is padding."""
    if n <= SPAN:
        return np.where(np.arange(SPAN) < n, np.arange(SPAN), -1)[None, :]
    starts = np.append(np.arange(0, n - SPAN, STEP), n - SPAN)
    return starts[:, None] + np.arange(SPAN)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(gates: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction: hidden states for gate inputs (time, window, 3 * HIDDEN), and what `_unread` needs."""
    h, states, kept = np.zeros((gates.shape[1], HIDDEN), gates.dtype), [], []
    for own in gates:
        past = h @ weights
        zr = _sigmoid(own[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN :] + r * past[:, 2 * HIDDEN :])
        kept.append((h, z, r, new, past[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states.append(h)
    return np.stack(states), kept


def _unread(d_states: np.ndarray, kept: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of `_read` by gate inputs and weights."""
    d_gates, d_weights, d_h = [], np.zeros_like(weights), np.zeros_like(d_states[0])
    for d_state, (h, z, r, new, past) in zip(d_states[::-1], kept[::-1]):
        d_h = d_h + d_state
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * past * r * (1 - r)
        d_past = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_gates.append(np.concatenate([d_z, d_r, d_new], axis=1))
        d_weights += h.T @ d_past
        d_h = d_h * z + d_past @ weights.T
    return np.stack(d_gates[::-1]), d_weights


class Network:
    """Weights by name, with the passes over windows of words."""

    def __init__(self, words: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.known = {w: i + 1 for i, w in enumerate(words)}
        self.w = {
            "words": np.zeros((len(words) + 1, EMBED), np.float32), "grams": draw(GRAM_ROWS, EMBED), "in": draw(EMBED, 6 * HIDDEN), "in_bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": draw(HIDDEN, 3 * HIDDEN), "back": draw(HIDDEN, 3 * HIDDEN), "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }

    def vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        rows, counts = _grams(words)
        share = (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        own = np.fromiter((self.known.get(x, 0) for x in words), np.int64, len(words))
        return self.w["words"][own] + np.einsum("uge,ug->ue", self.w["grams"][rows], share), (own, rows, share)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """Gate inputs of both directions for each vector, with one row more for padding."""
        padded = np.concatenate([vectors, np.zeros((1, EMBED), np.float32)])
        return padded @ self.w["in"] + self.w["in_bias"]

    def score(self, gates: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each window (rows of `gates`; -1 is padding)."""
        inputs = gates[windows.T]
        ahead, kept_a = _read(inputs[:, :, : 3 * HIDDEN], self.w["ahead"])
        back, kept_b = _read(inputs[::-1, :, 3 * HIDDEN :], self.w["back"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        look = np.exp(np.clip(states @ self.w["look"], -30, 30))
        look /= look.sum(axis=0)
        pooled = np.einsum("tbh,tb->bh", states, look)
        return _sigmoid(pooled @ self.w["out"] + self.w["bias"]), (kept_a, kept_b, states, look, pooled)

    def gradients(self, vectors: np.ndarray, read: tuple, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of `windows` against the labels `wanted`."""
        w, (own, rows, share) = self.w, read
        scores, (kept_a, kept_b, states, look, pooled) = self.score(self.gates(vectors), windows)
        d_logit = ((scores - wanted) / len(wanted)).astype(np.float32)
        d_pooled = d_logit[:, None] * w["out"]
        d_look = np.einsum("tbh,bh->tb", states, d_pooled)
        d_look = look * (d_look - (look * d_look).sum(axis=0))
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
        d_ahead, g_ahead = _unread(d_states[:, :, :HIDDEN], kept_a, w["ahead"])
        d_back, g_back = _unread(d_states[::-1, :, HIDDEN:], kept_b, w["back"])
        d_inputs = np.concatenate([d_ahead, d_back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
        d_gates = np.zeros((len(vectors) + 1, 6 * HIDDEN), np.float32)
        np.add.at(d_gates, windows.T.ravel(), d_inputs)
        padded = np.concatenate([vectors, np.zeros((1, EMBED), np.float32)])
        d_vectors = (d_gates @ w["in"].T)[:-1]
        d_words, d_grams = np.zeros_like(w["words"]), np.zeros_like(w["grams"])
        np.add.at(d_words, own, d_vectors)
        d_words[0] = 0
        used = share > 0
        np.add.at(d_grams, rows[used], (d_vectors[:, None, :] * share[:, :, None])[used])
        return {
            "words": d_words, "grams": d_grams, "in": padded.T @ d_gates, "in_bias": d_gates.sum(axis=0), "ahead": g_ahead, "back": g_back,
            "look": np.einsum("tbh,tb->h", states, d_look), "out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True),
        }


def train(texts: list[str], labels: list[int], steps: int = 170, batch: int = 256, rate: float = 0.01, seed: int = 7) -> Network | None:
    """A network fitted to texts labelled 0 or 1; None without both classes. Small samples are gone through more often to reach `steps`."""
    if len(set(labels)) < 2:
        return None
    rng = np.random.default_rng(seed)
    split = [WORD.findall((t or "").lower()) for t in texts]
    seen: dict[str, int] = {}
    for words in split:
        for x in set(words):
            seen[x] = seen.get(x, 0) + 1
    network = Network(sorted(x for x, n in seen.items() if n > 1), seed)
    index = {x: i for i, x in enumerate(seen)}
    places = [np.append(np.fromiter((index[x] for x in words), np.int64, len(words)), -1)[_windows(len(words))] for words in split]
    everything, wanted = list(index), np.array(labels, np.float32)
    mean, square, step = {k: np.zeros_like(x) for k, x in network.w.items()}, {k: np.zeros_like(x) for k, x in network.w.items()}, 0
    bounds = np.cumsum([0, *map(len, places)])
    rounds = max(14, steps // (len(texts) // batch + 1))
    for turn in range(rounds):
        if turn < rounds // 2:
            chosen = np.stack([own[rng.integers(len(own))] for own in places])
        else:
            gates = network.gates(np.concatenate([network.vectors(everything[k : k + 5000])[0] for k in range(0, len(everything), 5000)] or [np.empty((0, EMBED), np.float32)]))
            scores = np.concatenate([network.score(gates, own)[0] for own in np.array_split(np.concatenate(places), bounds[-1] // 4096 + 1)])
            chosen = np.stack([own[np.argmax(scores[a:b])] for own, a, b in zip(places, bounds, bounds[1:])])
        order = rng.permutation(len(chosen))
        for part in np.array_split(order, len(order) // batch + 1):
            rows, local = np.unique(chosen[part], return_inverse=True)
            local = local.reshape(-1, SPAN) - (rows[0] < 0)  # padding stays -1
            vectors, read = network.vectors([everything[i] for i in rows[rows >= 0]] or [""])
            step += 1
            for k, g in network.gradients(vectors, read, local, wanted[part]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                network.w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return network


class _Rows(dict):
    """Row numbers of words; new ones are noted."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at


class Scorer:
    """Scores lists of texts, keeping the gate inputs of a bounded number of words."""

    def __init__(self, network: Network):
        self.network, self.rows = network, _Rows()
        self.gates = np.empty((0, 6 * HIDDEN), np.float32)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.gates = _Rows(), self.gates[:0]
        places = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            places.append(np.append(np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)), -1)[_windows(len(words))])
        new, self.rows.new = self.rows.new, []
        made = [self.network.gates(self.network.vectors(new[k : k + 5000])[0])[:-1] for k in range(0, len(new), 5000)]
        self.gates = np.concatenate([self.gates, *made])
        table = np.concatenate([self.gates, self.network.gates(np.empty((0, EMBED), np.float32))])
        windows = np.concatenate(places)
        scores = np.concatenate([self.network.score(table, windows[k : k + 2048])[0] for k in range(0, len(windows), 2048)])
        return np.maximum.reduceat(scores, np.cumsum([0, *map(len, places)])[:-1])


def score_column(text: Column, network: Network | None) -> Column:
    """The toxicity score of each text, 0 to 1."""
    if network is None:
        return F.lit(0.0)
    kept: dict[str, Scorer] = {}

    def run(texts: pa.Array) -> pa.Array:
        scorer = kept.setdefault("own", Scorer(network))
        parts = [scorer(texts.slice(k, 500).to_pylist()) for k in range(0, len(texts), 500)]
        return pa.array(np.concatenate([np.empty(0), *parts]).astype(np.float64))

    return F.arrow_udf(run, "double")(text)


def train_on(labels: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 1500) -> Network | None:
    """Fit a network to the texts of at most `sample` labelled ids of each class, chosen by hash of the id."""
    place = F.xxhash64(F.col(id), F.lit("toxicity"))
    parts = [labels.where((F.col(label) == own) & F.col(id).isNotNull()).select(F.col(id), F.col(label)).orderBy(place, id).limit(sample) for own in (0, 1)]
    chosen = materialize(parts[0].union(parts[1]))  # 2 * `sample` ids at most
    rows = docs.select(id, text).join(F.broadcast(chosen), id).select(id, text, label).collect()
    rows.sort(key=lambda r: (r[0], r[2], r[1] or ""))
    return train([r[1] for r in rows], [r[2] for r in rows])
