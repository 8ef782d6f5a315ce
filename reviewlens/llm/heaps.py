"""Bounded lists of the best rows, filled side by side by many tasks and then merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTS = "slot long, score long, id long"
SHARES = 64  # parts in which one list is merged first
NO_ID = 2**63 - 1  # stands for a null id, so that it comes last among equals


class Heaps:
    """The ``k`` rows of the highest scores for each of a number of slots; of equal scores, those of the smallest ids."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, np.iinfo(np.int64).min)  # least: the score from which a row can enter
        self.slots, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slots):
            return
        slots, scores, ids = (np.concatenate(x) for x in ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        found = slots[order]
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
        kept = order[rank < self.k]
        self.slots, self.scores, self.ids = slots[kept], scores[kept], ids[kept]
        last = order[rank == self.k - 1]
        self.least[slots[last]] = scores[last]

    def rows(self) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"slot": self.slots, "score": self.scores, "id": self.ids})


def merged(lists: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each slot over all tasks' lists, with their ``rank`` from 1.

    A slot has up to ``k`` rows from every task, so its rows are first reduced in shares.
    """
    order = (F.desc("score"), F.asc("id"))
    share = Window.partitionBy("slot", F.pmod(F.xxhash64("id"), F.lit(SHARES))).orderBy(*order)
    few = lists.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("slot").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.withColumn("id", F.when(F.col("id") != NO_ID, F.col("id")))
