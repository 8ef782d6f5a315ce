"""Token counts of the language model, on texts made up for the test."""

import tracemalloc

import pandas as pd

from reviewlens.llm import lm_score


def test_counting_a_batch_takes_little_more_memory_than_its_texts():
    texts = [" ".join(f"w{(i * j) % 5000}" for j in range(300)) for i in range(5000)]
    batch = pd.DataFrame({"text": [*texts, ""]})
    tracemalloc.start()
    counts = next(lm_score._count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n"].sum() == 5000 * 301 + 1 and counts["key"].is_unique
    assert peak < 8 * sum(map(len, texts))
