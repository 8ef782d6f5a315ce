"""Quality scores by a factorisation machine over words, text structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.labelled import labelled_sample
from reviewlens.llm.native import text_of
from reviewlens.llm.toxicity import batches_of
from reviewlens.llm.words import split_words
from reviewlens.session import ship_package

ROWS = 1 << 16  # hashed words; the features of structure follow them
RANK = 6  # length of the vectors whose products weigh pairs of features
BINS = 12  # per statistic
ROWS_PER_CLASS = 3_000  # labelled documents of each class that the model learns from
STEPS, DOCS_PER_STEP, RATE = 400, 128, 0.02
STATISTICS = 11


def _statistics(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, distinct: int, n_chars: float) -> list[float]:
    """Structure of one text, from its raw bytes and words, and its length as the table states it."""
    n, size = max(len(starts), 1), max(len(data), 1)
    upper, digit = ((data >= 65) & (data <= 90)).sum(), ((data >= 48) & (data <= 57)).sum()
    mark = ((data > 32) & (data < 127)).sum() - upper - digit - ((data >= 97) & (data <= 122)).sum()
    repeated = (hashes[1:] == hashes[:-1]).sum()
    length = (ends - starts).mean() if len(starts) else 0
    return [
        np.log1p(len(starts)) / 10, distinct / n, upper / size * 2, digit / size * 4, mark / size * 2, repeated / n, length / 20,
        (data == 10).sum() / n * 4, (data >= 128).sum() / size, (data == 124).sum() / n, np.log1p(max(n_chars, 0)) / 12,
    ]


class Features:
    """Texts as sparse rows: feature numbers and values of text i stand from ``offsets[i]`` on."""

    def __init__(self, texts: list[str], n_chars: list[float]):
        words = split_words(texts, lower=False)
        text_bytes = np.cumsum([0, *(len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts)])
        columns, values, sizes = [], [], []
        for i in range(len(texts)):
            own = slice(words.offsets[i], words.offsets[i + 1])
            found, counts = np.unique(words.hashes[own] & np.uint64(ROWS - 1), return_counts=True)
            numbers = _statistics(words.data[text_bytes[i] : text_bytes[i + 1] - 1], words.starts[own], words.ends[own], words.hashes[own], len(found), n_chars[i])
            bins = np.clip(np.sqrt(np.clip(numbers, 0, 1)) * BINS, 0, BINS - 1).astype(np.int64)
            columns += [found.astype(np.int64), ROWS + np.arange(STATISTICS) * BINS + bins]
            values += [np.sqrt(counts / max(counts.sum(), 1)), np.ones(STATISTICS)]
            sizes.append(len(found) + STATISTICS)
        self.columns, self.values = np.concatenate(columns), np.concatenate(values).astype(np.float32)
        self.sizes = np.array(sizes)
        self.offsets = np.cumsum(self.sizes) - self.sizes


class FactorisationMachine:
    """logit = b + sum w x + sum over pairs (v_i . v_j) x_i x_j, in time linear in the features: over each of the
    vectors' places, the pairs make half of (sum v x) ** 2 - sum (v x) ** 2."""

    def __init__(self, seed: int = 11):
        size = ROWS + STATISTICS * BINS
        vectors = np.random.default_rng(seed).standard_normal((size, RANK)) * 0.02
        self.table = np.concatenate([np.zeros((size, 1)), vectors], 1).astype(np.float32)
        self.bias = 0.0

    def logits(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table[x.columns] * x.values[:, None]
        sums = np.add.reduceat(terms, x.offsets)
        squares = np.add.reduceat(terms[:, 1:] ** 2, x.offsets)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1), terms, sums

    def train(self, texts: list[str], n_chars: list[float], labels: np.ndarray, steps: int = STEPS, seed: int = 11) -> FactorisationMachine:
        """Adam with weight decay over a fixed number of steps on equal numbers of both classes; one class: no learning."""
        rng = np.random.default_rng(seed)
        classes = [np.flatnonzero(labels == c) for c in (0, 1)]
        if not all(map(len, classes)):
            return self
        mean, square = np.zeros_like(self.table), np.zeros_like(self.table)
        whole = Features(texts, n_chars)
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(c, DOCS_PER_STEP // 2) for c in classes])
            x = Features.__new__(Features)
            x.sizes = whole.sizes[chosen]
            x.offsets = np.cumsum(x.sizes) - x.sizes
            at = np.arange(x.sizes.sum()) + np.repeat(whole.offsets[chosen] - x.offsets, x.sizes)
            x.columns, x.values = whole.columns[at], whole.values[at]
            logits, terms, sums = self.logits(x)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[chosen]) / len(chosen)
            each = np.repeat(error, x.sizes)[:, None] * x.values[:, None]
            pull = np.repeat(sums, x.sizes, 0) - terms
            pull[:, 0] = 1
            flat = each * pull
            g = np.stack([np.bincount(x.columns, flat[:, k], len(self.table)) for k in range(RANK + 1)], 1).astype(np.float32)
            g += 1e-5 * self.table
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            rate = RATE * (1 - step / (steps + 1))
            self.table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
            self.bias -= rate * float(error.sum())
        return self

    def scores(self, texts: list[str], n_chars: list[float]) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(Features(texts, n_chars))[0].astype(np.float64), -30, 30)))


def quality(
    docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    length_col: str = "n_chars", rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Every input row with ``quality`` added: the probability (0 to 1) that the text is good.

    The model learns from ``labels.quality`` (0 or 1) of at most ``rows_per_class`` documents of each class that fulfil
    ``train``; ids only join labels to texts. Features are hashed words, statistics of the text's structure and the
    stated length ``length_col`` (null: 0). Every text is read whole; null and empty ones are scored by their structure
    alone. With labels of one kind or none, all scores are near 0.5. A column of this name in the input is replaced.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", rows_per_class, F.lit(True) if train is None else train, id_col, text_col, length_col)
    model = FactorisationMachine().train(sample["text"].tolist(), sample[f"_{length_col}"].fillna(0).tolist(), sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, length in batches:
            texts, sizes = batch.tolist(), length.tolist()
            yield pd.Series(np.concatenate([np.empty(0), *(shared.value.scores(texts[p], sizes[p]) for p in batches_of(texts))]))

    return docs.withColumn("quality", score(text_of(text_col), F.coalesce(F.col(length_col).cast("double"), F.lit(0.0))))
