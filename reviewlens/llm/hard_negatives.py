"""Hard negatives for contrastive training, from exact inner products by table lookups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.heaps import LISTS, NO_ID, Heaps, merged
from reviewlens.llm.native import scratch, stored
from reviewlens.session import ship_package

SCALE = 256  # steps of a component per unit
LARGEST = 4096  # components from this size on don't fit the whole-number scores
GROUP = 8  # dimensions per table: one byte of a bit plane
ANCHORS = 2_048  # that are broadcast and scored at a time
ROWS = 256  # candidates scored at a time


def whole_numbers(vectors: list[np.ndarray], size: int = 0) -> np.ndarray:
    """Vectors in whole steps, one per row; short ones are filled with zeros up to the longest one or ``size``."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    out = np.zeros((len(vectors), max(size, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(np.concatenate([np.empty(0), *vectors]).astype(np.float64) * SCALE)
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement bits of whole numbers, from the sign bit down: planes x rows x bytes of ``GROUP`` dimensions."""
    n = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length()
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(n, -1, -1)])


class SubsetSums:
    """For every group of dimensions, the sums of each anchor's components over all 256 subsets of them."""

    def __init__(self, anchors: np.ndarray):
        n, dims = anchors.shape
        groups = np.zeros((n, -(-dims // GROUP) * GROUP), np.int64)
        groups[:, :dims] = anchors
        subsets = np.arange(1 << GROUP)[:, None] >> np.arange(GROUP) & 1
        self.tables = np.ascontiguousarray(np.einsum("sd,ngd->gsn", subsets, groups.reshape(n, groups.shape[1] // GROUP, GROUP)))

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Inner products of candidates (rows) and anchors (columns), plane by plane: double, then add what the bytes say."""
        total = np.zeros((planes.shape[1], self.tables.shape[2]), np.int64)
        for i, plane in enumerate(planes):
            total <<= 1
            for table, octets in zip(self.tables, plane.T):
                if i:
                    total += table[octets]
                else:
                    total -= table[octets]  # the sign bit
        return total


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _scored(batches: Iterator[pd.DataFrame], anchors: Anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores of candidates, a few rows at a time."""
    sums = SubsetSums(anchors.vectors)
    dims = anchors.vectors.shape[1]
    for batch in batches:
        vectors = whole_numbers(batch["vector"].tolist(), dims)[:, :dims]
        ids, labels = batch["id"].to_numpy(np.int64), batch["label"].to_numpy(np.int64)
        for at in range(0, len(ids), ROWS):
            own = slice(at, at + ROWS)
            yield ids[own], labels[own], sums.scores(bit_planes(vectors[own]))


def _positives(rows: DataFrame, anchors: Anchors, k: int) -> pd.DataFrame:
    """The ``k`` nearest other rows of each anchor's label."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = shared.value
        heaps = Heaps(len(anchors.ids), k)
        for ids, labels, scores in _scored(batches, anchors):
            row, anchor = np.nonzero((labels[:, None] == anchors.labels) & (ids[:, None] != anchors.ids) & (scores >= heaps.least))
            heaps.offer(anchor, scores[row, anchor], ids[row])
        yield from heaps.rows()

    return merged(rows.mapInPandas(search, LISTS), k).orderBy("slot", "rank").toPandas()  # k rows per anchor of the block


def _negatives(rows: DataFrame, anchors: Anchors, owner: np.ndarray, score: np.ndarray, k: int, low: int, high: int) -> DataFrame:
    """For each positive (its anchor and score), the ``k`` nearest rows of other labels in its range of scores."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, owner, score))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, owner, score = shared.value
        heaps = Heaps(len(owner), k)
        for ids, labels, scores in _scored(batches, anchors):
            near = 100 * np.where(labels[:, None] != anchors.labels, scores, np.iinfo(np.int64).min // 100)[:, owner]
            row, slot = np.nonzero((near >= low * score) & (near <= high * score) & (near // 100 >= heaps.least))
            heaps.offer(slot, near[row, slot] // 100, ids[row])
        yield from heaps.rows()

    return merged(rows.mapInPandas(search, LISTS), k)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, id_col: str = "vec_id",
    vector_col: str = "embedding", label_col: str = "label", block: int = ANCHORS,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are similar,
    but not more so than the positive: with ``low`` to ``high`` per cent of its score.

    Components become whole numbers, ``floor(256 * x)``, and a score is the exact inner product of two rows. Anchors come
    in blocks. For each block, every task holds tables of the sums over all subsets of eight dimensions, and candidates
    look their bits up in them. A first pass finds the positives, a second one the negatives; both keep bounded lists.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, then smaller ids; a null id comes last and is no anchor. Rows with a
    null label, a null vector, or a component that is null, not finite or of 4096 and more take no part. Shorter vectors
    are filled with zeros. Repeated rows are candidates of their own; of rows that share an anchor's id, one is the
    anchor and none its positive. Ids and labels are whole numbers. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    kept = rows.where(F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    source = kept.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
    with scratch(spark):
        queries = kept.where(anchor & F.col(id_col).isNotNull())
        queries = queries.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"))).alias("row"))
        blocks = -(-queries.count() // block) or 1
        queries = stored(queries.select("id", "row.*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")), "anchors")
        found = None
        for number in range(blocks):
            own = queries.where(F.col("block") == number).toPandas().sort_values("id")
            anchors = Anchors(own["id"].to_numpy(np.int64), own["label"].to_numpy(np.int64), whole_numbers(own["vector"].tolist()))
            near = _positives(source, anchors, positives)
            owner, score = near["slot"].to_numpy(np.int64), near["score"].to_numpy(np.int64)
            pairs = pd.DataFrame({"slot": np.arange(len(near)), "anchor_id": anchors.ids[owner], "positive_id": near["id"].astype("Int64"), "positive_score": score})
            pairs = spark.createDataFrame(pairs, "slot long, anchor_id long, positive_id long, positive_score long")
            lists = _negatives(source, anchors, owner, score, negatives, low, high).join(F.broadcast(pairs), "slot")
            part = lists.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            part = stored(part, "hard_negatives", result=True)
            found = part if found is None else found.union(part)
    return found
