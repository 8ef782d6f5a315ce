"""Gradient steps and probabilities of the language model, on texts made up for the test."""

import random
import tracemalloc

import numpy as np
import pandas as pd

from reviewlens.llm import lm_score
from reviewlens.llm.lm_score import BUCKETS, CLASSES, GROUPS, KINDS


def _model_and_tokens(n_texts):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(60)) for _ in range(n_texts)]
    tokens = lm_score.read_tokens(texts)
    keys, first, n = np.unique(tokens.keys, return_index=True, return_counts=True)
    head = pd.DataFrame({"key": keys.view(np.int64), "class": tokens.classes[first], "n": n}).sort_values(["n", "key"], ascending=[False, True])
    return lm_score.ClassModel(head), tokens


def _softmax(x):
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def test_a_step_moves_every_weight_row_by_its_gradient():
    model, tokens = _model_and_tokens(40)
    groups, row = model.groups(tokens.keys), np.arange(len(tokens.keys))
    assert len(row) <= lm_score.TOKENS  # a single step
    before = model.weights.astype(np.float64)
    rows = np.column_stack([tokens.contexts, KINDS * BUCKETS + tokens.classes, np.full(len(row), len(before) - 1)])
    summed = before[rows].sum(1)
    error = -np.hstack([_softmax(summed[:, :CLASSES]), _softmax(summed[:, CLASSES:])])
    error[row, tokens.classes] += 1
    error[row, CLASSES + groups] += 1
    gradient = np.zeros_like(before)
    for k in range(rows.shape[1]):
        np.add.at(gradient, rows[:, k], error)
    gradient[KINDS * BUCKETS : -1, :CLASSES] = 0  # the rows of classes only weigh groups
    used = 1e-3 + (gradient**2).mean(1)
    expected = before + 0.3 / np.sqrt(used)[:, None] * gradient
    touched = np.append(np.unique(tokens.contexts), np.arange(KINDS * BUCKETS, len(before)))
    expected[touched] -= 1e-4 * before[touched]

    found = np.full(len(before), 1e-3, np.float32)
    model.learn(tokens, found, 0)
    assert np.bincount(tokens.contexts.ravel()).max() > lm_score.LONG  # rows of many tokens are among them
    np.testing.assert_allclose(model.weights, expected, rtol=1e-4, atol=1e-4)
    np.testing.assert_allclose(found, used, rtol=1e-4)


def test_probabilities_take_little_memory_beyond_their_own():
    model, tokens = _model_and_tokens(400)
    tracemalloc.start()
    shares = model.probabilities(tokens.contexts, tokens.classes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares.shape == (len(tokens.keys), CLASSES + GROUPS)
    assert peak < 1.5 * shares.nbytes
