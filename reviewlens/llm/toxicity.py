"""Toxicity scores by a bidirectional gated recurrent network over overlapping windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.labelled import labelled_sample
from reviewlens.llm.native import text_of
from reviewlens.llm.words import Words, mix, split_words
from reviewlens.session import ship_package

WINDOW, STRIDE = 24, 16  # words per window, and from one window's start to the next
UNITS = 8  # of each direction
WIDTH = 8  # of a word's input vector
WORD_ROWS, CHAR_ROWS = 1 << 16, 1 << 13  # hashed tables of word and of character vectors
ROWS_PER_CLASS = 1_500  # labelled documents of each class that the network learns from
STEPS, DOCS_PER_STEP = 300, 40
RATE = 0.01
TEXT_BYTES = 4_000_000  # of texts scored at a time


class Inputs:
    """A batch as windows of word numbers; number 0 fills short windows. Equal words share their number."""

    def __init__(self, words: Words):
        keys, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        hashed = np.stack([keys, mix(keys + np.uint64(1))], 1)  # two rows for a word, so that no two words share both
        self.rows = (hashed & np.uint64(WORD_ROWS - 1)).astype(np.int64)
        starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
        data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
        # character trigrams of each distinct word, the space before and after it included
        self.of = np.repeat(np.arange(len(keys)), sizes)
        at = np.arange(len(self.of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        before, after = np.where(at > 0, data[at - 1], 32), data[at + 1]
        self.chars = ((before * 65_537 + data[at] * 257 + after) * 40_503 >> 4) % CHAR_ROWS
        self.sizes = np.maximum(sizes, 1).astype(np.float32)
        counts = words.counts
        self.windows = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)  # per text; the last one reaches its end
        text = np.repeat(np.arange(len(counts)), self.windows)
        self.first = np.cumsum(self.windows) - self.windows
        begin = (np.arange(len(text)) - self.first[text]) * STRIDE
        place = begin[:, None] + np.arange(WINDOW)
        there = place < counts[text][:, None]
        self.ids = np.where(there, np.append(which + 1, 0)[np.where(there, words.offsets[text][:, None] + place, -1)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # exp may reach infinity, which gives the right limit
        return 1 / (1 + np.exp(-x))


class Network:
    """Word and character vectors feed a gated recurrent layer in each direction; attention pools its states."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": make(WORD_ROWS, WIDTH, scale=0.1), "char": make(CHAR_ROWS, WIDTH, scale=0.1)}
        for d in "fb":
            self.p |= {f"w{d}": make(WIDTH, 3 * UNITS, scale=0.4), f"u{d}": make(UNITS, 3 * UNITS, scale=0.3), f"b{d}": np.zeros(3 * UNITS, np.float32)}
        self.p |= {"att": make(2 * UNITS, scale=0.3), "out": make(2 * UNITS, scale=0.3), "bias": np.full(1, -2, np.float32)}

    def _vectors(self, x: Inputs) -> np.ndarray:
        chars = self.p["char"][x.chars]
        sums = np.stack([np.bincount(x.of, chars[:, k], len(x.rows)) for k in range(WIDTH)], 1) / x.sizes[:, None]
        words = self.p["word"][x.rows[:, 0]] + self.p["word"][x.rows[:, 1]] + sums
        return np.concatenate([np.zeros((1, WIDTH)), words]).astype(np.float32)

    def _gates(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {d: vectors @ self.p[f"w{d}"] + self.p[f"b{d}"] for d in "fb"}

    def forward(self, gates: dict[str, np.ndarray], ids: np.ndarray, keep: bool = False):
        """The logit of every window of word numbers; with ``keep``, also what the gradient needs."""
        n, there = len(ids), ids > 0
        states, tape = np.zeros((WINDOW, n, 2 * UNITS), np.float32), {}
        for d, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            h, u = np.zeros((n, UNITS), np.float32), self.p[f"u{d}"]
            for t in order:
                g = gates[d][ids[:, t]]
                zr = _sigmoid(g[:, : 2 * UNITS] + h @ u[:, : 2 * UNITS])
                z, r = zr[:, :UNITS] * there[:, t, None], zr[:, UNITS:]
                c = 2 * _sigmoid(2 * (g[:, 2 * UNITS :] + (r * h) @ u[:, 2 * UNITS :])) - 1  # tanh
                if keep:
                    tape[d, t] = (h, z, r, c)
                h = h + z * (c - h)
                states[t, :, UNITS * (d == "b") : UNITS * (d == "b") + UNITS] = h
        focus = np.where(there.T, states @ self.p["att"], -30)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tn,tnk->nk", focus, states)
        logits = pooled @ self.p["out"] + self.p["bias"][0]
        return (logits, states, tape, focus, pooled) if keep else logits

    def gradient(self, x: Inputs, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the log loss of the texts; a text is as toxic as its windows together (log of summed exponentials)."""
        vectors = self._vectors(x)
        logits, states, tape, focus, pooled = self.forward(self._gates(vectors), x.ids, keep=True)
        top = np.maximum.reduceat(logits, x.first)
        text = np.repeat(np.arange(len(labels)), x.windows)
        share = np.exp(logits - top[text])
        total = np.add.reduceat(share, x.first)
        error = (_sigmoid(top + np.log(total)) - labels) / len(labels)
        dlogit = (error[text] * share / total[text]).astype(np.float32)
        g = {"out": pooled.T @ dlogit, "bias": dlogit.sum(keepdims=True)}
        dpooled = dlogit[:, None] * self.p["out"]
        dfocus = np.einsum("nk,tnk->tn", dpooled, states)
        dfocus = focus * (dfocus - (focus * dfocus).sum(0))
        dstates = focus[:, :, None] * dpooled + dfocus[:, :, None] * self.p["att"]
        g["att"] = np.einsum("tn,tnk->k", dfocus, states)
        dvectors = np.zeros_like(vectors)
        for d, order in (("f", range(WINDOW - 1, -1, -1)), ("b", range(WINDOW))):
            u, dh, du = self.p[f"u{d}"], np.zeros((len(x.ids), UNITS), np.float32), np.zeros((UNITS, 3 * UNITS), np.float32)
            dgates = np.zeros((WINDOW, len(x.ids), 3 * UNITS), np.float32)
            for t in order:
                h, z, r, c = tape[d, t]
                dh = dh + dstates[t, :, UNITS * (d == "b") : UNITS * (d == "b") + UNITS]
                dc = dh * z * (1 - c * c)
                dz = dh * (c - h) * z * (1 - z)
                drh = dc @ u[:, 2 * UNITS :].T
                dr = drh * h * r * (1 - r)
                dzr = np.concatenate([dz, dr], 1)
                du += np.concatenate([h.T @ dzr, (r * h).T @ dc], 1)
                dgates[t] = np.concatenate([dzr, dc], 1)
                dh = dh * (1 - z) + drh * r + dzr @ u[:, : 2 * UNITS].T
            ids, flat = x.ids.T.ravel(), dgates.reshape(-1, 3 * UNITS)
            summed = np.stack([np.bincount(ids, flat[:, k], len(vectors)) for k in range(3 * UNITS)], 1).astype(np.float32)
            summed[0] = 0
            g |= {f"u{d}": du, f"w{d}": vectors.T @ summed, f"b{d}": summed.sum(0)}
            dvectors += summed @ self.p[f"w{d}"].T
        dwords = dvectors[1:]
        add = lambda rows, values, size: np.stack([np.bincount(rows, values[:, k], size) for k in range(WIDTH)], 1).astype(np.float32)
        g["word"] = add(x.rows.T.ravel(), np.concatenate([dwords, dwords]), WORD_ROWS)
        g["char"] = add(x.chars, (dwords / x.sizes[:, None])[x.of], CHAR_ROWS)
        return g

    def train(self, texts: list[str], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> Network:
        """Adam over a fixed number of steps, each on one toxic text for three clean ones. Without labels of both kinds, nothing is learned."""
        rng = np.random.default_rng(seed)
        clean, toxic = np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)
        if not len(clean) or not len(toxic):
            return self
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(toxic, DOCS_PER_STEP // 4), rng.choice(clean, DOCS_PER_STEP - DOCS_PER_STEP // 4)])
            for k, g in self.gradient(Inputs(split_words([texts[i] for i in chosen])), labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
                self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text's most toxic window."""
        if not len(texts):
            return np.empty(0)
        x = Inputs(split_words(texts))
        gates = self._gates(self._vectors(x))
        logits = np.concatenate([self.forward(gates, x.ids[at : at + 4096]) for at in range(0, len(x.ids), 4096)])
        return _sigmoid(np.maximum.reduceat(logits.astype(np.float64), x.first))


def batches_of(texts: list[str], most: int = TEXT_BYTES) -> Iterator[slice]:
    """Consecutive slices of about this many characters; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def toxicity(
    docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    rows_per_class: int = ROWS_PER_CLASS, steps: int = STEPS,
) -> DataFrame:
    """Every input row with ``toxicity`` added: the probability (0 to 1) that the text is toxic.

    The network learns from ``labels.toxic`` (0 or 1) of at most ``rows_per_class`` documents of each class that fulfil
    ``train``; ids only join labels to texts. It then reads every whole text in windows of 24 words that overlap by
    a third; the score is that of the worst window. Null and empty texts are scored as an empty window. With labels of one
    kind or none, all scores are near the untrained network's low one. A column of this name in the input is replaced.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", rows_per_class, F.lit(True) if train is None else train, id_col, text_col)
    network = Network().train(sample["text"].tolist(), sample["label"].to_numpy(), steps)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([np.empty(0), *(shared.value.scores(texts[part]) for part in batches_of(texts))]))

    return docs.withColumn("toxicity", score(text_of(text_col)))
