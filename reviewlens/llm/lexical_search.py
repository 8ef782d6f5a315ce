"""Ranked lexical search in reverse: the queries are indexed, and the documents stream through their index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.heaps import LISTS, NO_ID, Heaps, merged
from reviewlens.llm.native import scratch, stored, text_of
from reviewlens.llm.toxicity import batches_of
from reviewlens.llm.words import MARKS, Words, split_words
from reviewlens.session import ship_package

BLOCK_BYTES = 16_000_000  # of item texts that are indexed, and so broadcast, at a time
TEXT_BYTES = 1_000_000  # of documents that are looked up at a time
CELLS = 2_000_000  # of scores that a task holds at a time: documents times items


@dataclass
class Index:
    """Inverted index of a block of items: term t stands in the items ``items[offsets[t]:offsets[t + 1]]``."""

    terms: np.ndarray  # sorted hashes
    offsets: np.ndarray
    items: np.ndarray
    repeats: np.ndarray  # how often the item has the term
    n_items: int

    @classmethod
    def of(cls, texts: list[str]) -> Index:
        words = split_words(texts, between=MARKS)
        terms, which = np.unique(words.hashes, return_inverse=True)
        pairs, repeats = np.unique(which * len(texts) + np.repeat(np.arange(len(texts)), words.counts), return_counts=True)
        return cls(terms, np.searchsorted(pairs, np.arange(len(terms) + 1) * len(texts)), pairs % len(texts), repeats, len(texts))

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of every indexed term in a batch of texts, by text."""
        if not len(self.terms):
            return (np.empty(0, np.int64),) * 3
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        found = self.terms[place] == words.hashes
        text = np.repeat(np.arange(len(words.counts)), words.counts)[found]
        pairs, counts = np.unique(text * len(self.terms) + place[found], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), counts


@dataclass
class Corpus:
    """What a score needs to know of all documents: ``n`` with terms, their ``total`` of terms, and each term's weight."""

    n: int
    total: int
    weights: np.ndarray

    def lengths(self, counts: np.ndarray) -> np.ndarray:
        """The part of a term's saturation that grows with a document's length, in hundredths of that of a mean one."""
        return np.array([25 + 75 * int(c) * self.n // self.total for c in counts], np.int64)


def _weigh(n: int, holders: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holders], np.int64)


def _batches(texts: list[str], index: Index) -> Iterator[tuple[slice, Words]]:
    most = max(1, CELLS // max(1, index.n_items))
    for part in batches_of(texts, TEXT_BYTES):
        for at in range(part.start, part.stop, most):
            own = slice(at, min(part.stop, at + most))
            yield own, split_words(texts[own], between=MARKS)


def corpus_statistics(source: DataFrame, index: Index) -> Corpus:
    """Count the documents and terms of a corpus, and the documents that hold each indexed term."""
    shared = source.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        holders, n, total = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            texts = batch["text"].tolist()
            for _, words in _batches(texts, index):
                holders += np.bincount(index.counts(words)[1], minlength=len(holders))
                n, total = n + int((words.counts > 0).sum()), total + len(words.hashes)
        seen = np.flatnonzero(holders)
        yield pd.DataFrame({"term": np.concatenate([[-2, -1], seen]), "n": np.concatenate([[n, total], holders[seen]])})

    sums = source.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(sums["term"].tolist(), sums["n"].tolist()))  # one row per indexed term at most
    n = found.get(-2, 0)
    return Corpus(n, found.get(-1, 0), _weigh(n, np.array([found.get(t, 0) for t in range(len(index.terms))], np.int64)))


def _scores(index: Index, corpus: Corpus, words: Words) -> np.ndarray:
    """Scores of a batch of documents for all items of the index."""
    text, term, count = index.counts(words)
    length = corpus.lengths(words.counts)[text] if len(text) else count
    worth = corpus.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))
    listed = np.diff(index.offsets)[term]
    at = np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed, listed) + np.repeat(index.offsets[term], listed)
    scores = np.zeros(len(words.counts) * index.n_items, np.int64)
    np.add.at(scores, np.repeat(text, listed) * index.n_items + index.items[at], np.repeat(worth, listed) * index.repeats[at])
    return scores.reshape(-1, index.n_items)


def _best(source: DataFrame, index: Index, corpus: Corpus, k: int) -> DataFrame:
    """Every task's best documents for each item."""
    shared = source.sparkSession.sparkContext.broadcast((index, corpus))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, corpus = shared.value
        heaps = Heaps(index.n_items, k)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["id"].to_numpy(np.int64)
            for part, words in _batches(texts, index):
                scores = _scores(index, corpus, words)
                doc, item = np.nonzero((scores > 0) & (scores >= heaps.least))
                heaps.offer(item, scores[doc, item], ids[part][doc])
        yield from heaps.rows()

    return source.mapInPandas(search, LISTS)


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` documents that match each item's text best.

    Terms are runs of ASCII digits, ASCII letters (A-Z in lower case) and characters beyond ASCII. A document's score
    sums over the item's terms, repeats included, the term's weight (rare terms weigh more) times its saturated count
    in the document (less in long ones), all in whole numbers. The terms of a block of items make an inverted index
    that every task holds; the documents' term counts run through it twice, for the corpus statistics and for the
    scores. Each task keeps a bounded list per item, and the lists are merged. Blocks bound what is broadcast.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``, for scores above 0; equal scores by ascending id.
    Ids of documents are whole numbers; a null id comes last among equals. Null and empty texts match nothing. Every
    row is a document of its own, also a repeated one; repeated items count once, and items that share an id but not
    their text get a list each. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_of(text_col).alias("text"))
    with scratch(spark):
        wanted = items.select(F.col(item_col).alias("item"), text_of(item_text_col).alias("text")).distinct()
        size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        blocks = -(-size // block_bytes) or 1
        wanted = stored(wanted.withColumn("block", F.pmod(F.xxhash64("text", "item"), F.lit(blocks))), "search_items")
        found = None
        for block in range(blocks):
            own = wanted.where(F.col("block") == block).orderBy("item", "text").toArrow()
            index = Index.of(own["text"].to_pylist())
            best = merged(_best(source, index, corpus_statistics(source, index), k), k)
            names = spark.createDataFrame(own.select(["item"]).append_column("slot", pa.array(range(len(own)), pa.int64())))
            part = stored(best.join(F.broadcast(names), "slot").select("item", "rank", "id", "score"), "search_results", result=True)
            found = part if found is None else found.union(part)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
