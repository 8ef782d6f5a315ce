"""Scores of texts under a maximum-entropy language model with hashed features and word classes."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import stored, text_of
from reviewlens.llm.toxicity import batches_of
from reviewlens.llm.words import Words, mix, split_words
from reviewlens.operators.parallel import spread
from reviewlens.session import ship_package

CLASSES = 48  # of words, by their endings; the last one is the end of a text
GROUPS = 16  # within a class: its most frequent words, each alone, and last all others together
BUCKETS = 1 << 14  # hashed contexts of each kind
KINDS = 3  # the word before, the two words before, and the one before the last (a skip)
PARTS, ROUNDS = 6, 3  # tasks that learn side by side, at least, and how often their weights are brought together
PART_TOKENS = 4_000_000  # that one of these tasks learns from in all rounds, about
TOKENS = 4_096  # per gradient step
BLOCK = 512  # tokens whose probabilities are worked out at a time, so that they stay in a core's cache
LONG = 9  # tokens of a step that share a context: so many and more are summed on their own
LIMIT = 60  # of summed weights either way: their exponentials, and sums of these, are ordinary 32-bit floats
HEAD = 100_000  # most frequent words whose counts every task holds; the others' counts are joined
COUNT_BYTES = 2_000_000  # of texts whose tokens a task counts at a time
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text


@dataclass
class Tokens:
    """Tokens of a batch, the end of each text included."""

    keys: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray  # one row of numbers of weight rows per token
    offsets: np.ndarray


def _word_classes(words: Words) -> np.ndarray:
    last, before = words.data[words.ends - 1].astype(np.int64), words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
    return (last * 31 + before * 7) % (CLASSES - 1)


def read_tokens(texts: list[str]) -> Tokens:
    words = split_words(texts)
    sizes = words.counts + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    keys = np.full(offsets[-1], END)
    places = np.arange(len(words.hashes)) + np.repeat(np.arange(len(sizes)), words.counts)
    keys[places] = words.hashes
    classes = np.full(len(keys), CLASSES - 1)
    classes[places] = _word_classes(words)
    position = np.arange(len(keys)) - np.repeat(offsets[:-1], sizes)
    one = np.where(position > 0, np.roll(keys, 1), np.uint64(0))
    two = np.where(position > 1, np.roll(keys, 2), np.uint64(0))
    hashed = (one, mix(one * np.uint64(3) + two), mix(two + np.uint64(5)))
    contexts = np.stack([(h & np.uint64(BUCKETS - 1)).astype(np.int64) + k * BUCKETS for k, h in enumerate(hashed)], 1)
    return Tokens(keys, classes, contexts, offsets)


def _row_sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> None:
    """Put the sums of the rows ``order[starts[i]:starts[i] + sizes[i]]`` of ``values`` into ``sums``.

    Runs of ``LONG`` rows and more come first, then the others from long to short, so that each step adds to one slice.
    """
    values.take(order.take(starts), 0, out=sums, mode="clip")
    long = np.count_nonzero(sizes >= LONG)
    for i in range(long):
        sums[i] = values.take(order[starts[i] : starts[i] + sizes[i]], 0).sum(0)
    for k in range(1, LONG - 1):
        more = slice(long, np.count_nonzero(sizes > k))
        sums[more] += values.take(order.take(starts[more] + k), 0)


class ClassModel:
    """P(class | context) and P(group | class, context): softmaxes over the summed weight rows of the context's features.

    A weight row has a column for each class, then one for each group. Behind the rows of contexts, each class has a row
    that only weighs groups, and the last row is for every token.
    """

    def __init__(self, head: pd.DataFrame):
        """``head`` has ``key`` and ``class`` of frequent words, the most frequent first."""
        rank = head.groupby("class").cumcount().to_numpy()
        own = rank < GROUPS - 1
        keys, classes, rank = head["key"].to_numpy(np.int64)[own], head["class"].to_numpy(np.int64)[own], rank[own]
        order = np.argsort(keys)
        self.alone, self.places = keys[order], rank[order]
        self.weights = np.zeros((KINDS * BUCKETS + CLASSES + 1, CLASSES + GROUPS), np.float32)
        of_class = self.weights[KINDS * BUCKETS : -1, CLASSES:]
        of_class[:, :-1] = -1e4  # groups without a word have no probability
        of_class[classes, rank] = 0
        if (classes == CLASSES - 1).any():
            of_class[-1, -1] = -1e4  # the end of a text is alone in its class

    def groups(self, keys: np.ndarray) -> np.ndarray:
        """The group of each word within its class."""
        place = np.searchsorted(self.alone, keys.view(np.int64))
        there = np.append(self.alone, 0)[place] == keys.view(np.int64)
        return np.where(there & (place < len(self.alone)), np.append(self.places, 0)[place], GROUPS - 1)

    def probabilities(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of all classes, then of all groups within the given class."""
        w, shares = self.weights, np.empty((len(classes), self.weights.shape[1]), np.float32)
        of_class = w[KINDS * BUCKETS : -1] + w[-1]
        for at in range(0, len(shares), BLOCK):
            own, rows = shares[at : at + BLOCK], contexts[at : at + BLOCK]
            of_class.take(classes[at : at + BLOCK], 0, out=own, mode="clip")
            for k in range(KINDS):
                own += w.take(rows[:, k], 0)
            np.exp(np.clip(own, -LIMIT, LIMIT, out=own), out=own)
            for part in (own[:, :CLASSES], own[:, CLASSES:]):
                part /= (part @ np.ones(part.shape[1], np.float32))[:, None]
        return shares

    def log_likelihoods(self, tokens: Tokens, groups: np.ndarray) -> np.ndarray:
        """Of each token's class and group, given its context."""
        found = np.empty(len(groups))
        for at in range(0, len(found), TOKENS):
            some = slice(at, at + TOKENS)
            shares, row = self.probabilities(tokens.contexts[some], tokens.classes[some]), np.arange(len(found[some]))
            both = shares[row, tokens.classes[some]].astype(np.float64) * shares[row, CLASSES + groups[some]]
            found[some] = np.log(np.maximum(both, 1e-60))
        return found

    def learn(self, tokens: Tokens, used: np.ndarray, seed: int) -> None:
        """One pass of gradient steps, each weight row with a rate that falls as it is ``used``."""
        order, groups = np.random.default_rng(seed).permutation(len(tokens.keys)), self.groups(tokens.keys)
        for at in range(0, len(order), TOKENS):
            chosen = order[at : at + TOKENS]
            contexts, classes, row = tokens.contexts.take(chosen, 0), tokens.classes.take(chosen), np.arange(len(chosen))
            error = self.probabilities(contexts, classes)
            error[row, classes] -= 1
            error[row, CLASSES + groups.take(chosen)] -= 1
            rows = contexts.T.ravel().astype(np.min_scalar_type(len(self.weights)))  # short numbers sort faster
            by_row = np.argsort(rows, kind="stable")
            rows = rows.take(by_row).astype(np.int64)
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            sizes = np.diff(starts, append=len(rows))
            by_size = np.argsort(-np.minimum(sizes, LONG).astype(np.int8), kind="stable")
            starts, sizes = starts.take(by_size), sizes.take(by_size)
            found = np.append(rows.take(starts), np.arange(KINDS * BUCKETS, len(self.weights)))
            sums = np.empty((len(found), error.shape[1]), np.float32)
            _row_sums(error, by_row % len(chosen), starts, sizes, sums[: len(starts)])
            sums[len(starts) : -1, :CLASSES] = 0
            sums[len(starts) : -1, CLASSES:] = np.eye(CLASSES, dtype=np.float32).take(classes, 0).T @ error[:, CLASSES:]
            sums[-1] = error.sum(0)
            used[found] += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
            sums *= (-0.3 / np.sqrt(used.take(found)))[:, None]
            kept = self.weights.take(found, 0)
            kept *= np.float32(1 - 1e-4)
            sums += kept
            self.weights[found] = sums


def fit_classes(texts: DataFrame, n_tokens: int, head: pd.DataFrame) -> ClassModel:
    """Train the class model side by side on parts of ``texts`` (``id`` and ``text``), with the frequent words of ``head``.

    Each round learns from its share of the rows, chosen by a hash of their ids, so that every row is learned once. It
    starts from the mean of what the tasks of the round before changed.
    """
    model, parts = ClassModel(head), spread(texts).coalesce(max(PARTS, -(-n_tokens // PART_TOKENS)))
    columns = [f"c{k}" for k in range(CLASSES + GROUPS)]
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = copy(shared.value)
            own.weights, used = own.weights.copy(), np.full(len(own.weights), 1e-3, np.float32)
            for batch in batches:
                held = batch["text"].tolist()
                for part in batches_of(held, 2_000_000):
                    own.learn(read_tokens(held[part]), used, turn)
            change = own.weights - shared.value.weights
            rows = np.flatnonzero(np.abs(change).max(1) > 0)
            for at in range(0, len(rows), 10_000):
                some = rows[at : at + 10_000]
                out = pd.DataFrame(change[some], columns=columns)
                out.insert(0, "row", some.astype(np.int32))
                yield out

        own_rows = parts.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("text")
        changes = own_rows.mapInPandas(learn, ", ".join(["row int", *(f"{c} float" for c in columns)]))
        sums = changes.groupBy("row").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in columns))  # one count for all columns
        mean = sums.select("row", *((F.col(c) / F.col("n")).cast("float").alias(c) for c in columns)).toArrow()  # one row per weight row
        rows = mean["row"].to_numpy()
        for k, c in enumerate(columns):
            model.weights[rows, k] += mean[c].to_numpy()
        shared.destroy()
    return model


def group_mass(sums: dict[int, tuple[int, int]], head: pd.DataFrame, model: ClassModel) -> np.ndarray:
    """The counts of each class's groups, each word's raised by a half, and one more half for words never seen.

    ``sums`` has the tokens and distinct words of each class.
    """
    mass = np.full((CLASSES, GROUPS), 0.5)
    mass[list(sums), -1] += [n + 0.5 * v for n, v in sums.values()]
    keys, classes, n = head["key"].to_numpy(np.int64), head["class"].to_numpy(np.int64), head["n"].to_numpy() + 0.5
    groups = model.groups(keys)
    alone = groups < GROUPS - 1
    np.subtract.at(mass[:, -1], classes[alone], n[alone])
    mass[classes[alone], groups[alone]] = n[alone]
    return mass


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tokens of each class and their numbers. Only a slice of a batch is split into words at a time."""
    for batch in batches:
        texts = batch["text"].tolist()
        found = [(np.array([END]), np.array([CLASSES - 1]), np.array([len(texts)]))]
        for part in batches_of(texts, COUNT_BYTES):
            words = split_words(texts[part])
            keys, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            found.append((keys, _word_classes(words)[first], counts))
        keys, classes, counts = (np.concatenate(x) for x in zip(*found))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(which, counts, len(keys)).astype(np.int64)
        yield pd.DataFrame({"key": keys.view(np.int64), "class": classes[first].astype(np.int32), "n": counts})


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text under a unigram base and under the class model.

    Tokens are what stands between ASCII white space, A-Z in lower case, and one end for each text. Counts come from all
    rows that fulfil ``train``. A word's probability is that of its class in its context, times that of its group
    in this class and context. The frequent words of a class are groups of their own; the others share one by their
    counts, each raised by a half, with one more half for words never seen. The class model learns from the same rows.

    Returns one row per input row: the id column, ``held_out`` (not in training), ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``. Null and empty texts are an end alone. Without
    training rows, every token is unknown. Repeated rows are each counted and scored; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    trained = rows.where("train")
    counts = trained.select("text").mapInPandas(_count, "key long, class int, n long")
    counts = stored(counts.groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "lm_counts")
    sums = {r["class"]: (r["n"], r["v"]) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    total, distinct = sum(n for n, _ in sums.values()), sum(v for _, v in sums.values())
    base = np.log10(total + 0.5 * (distinct + 1))
    head = counts.orderBy(F.desc("n"), "key").limit(HEAD).toPandas()
    model = fit_classes(trained.select("id", "text"), int(total), head)
    mass = group_mass(sums, head, model)
    head = head.sort_values("key")
    shared = spark.sparkContext.broadcast((model, np.log10(mass), head["key"].to_numpy(np.int64), np.log10(head["n"].to_numpy(np.float64) + 0.5)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, mass, known, weights = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].tolist()
            for part in batches_of(texts, 1_000_000):
                tokens = read_tokens(texts[part])
                keys, starts = tokens.keys.view(np.int64), tokens.offsets[:-1]
                words, which = np.unique(keys, return_inverse=True)  # each distinct word is looked up once
                groups = model.groups(words).take(which)
                logs = model.log_likelihoods(tokens, groups)
                place = np.searchsorted(known, words)
                there = np.append(known, 0)[place] == words if len(known) else np.zeros(len(words), bool)
                weight = np.where(there, np.append(weights, 0)[place], 0).take(which)
                there = there.take(which)
                out = pd.DataFrame({"row": row + np.arange(len(starts)), "id": batch["id"].iloc[part].to_numpy(), "held_out": ~batch["train"].iloc[part].to_numpy(bool)})
                out["n_tokens"] = np.diff(tokens.offsets)
                out["n_head"] = np.add.reduceat(there.astype(np.int64), starts)
                out["weight"] = np.add.reduceat(weight, starts)
                out["context"] = np.add.reduceat(logs / np.log(10) - mass[tokens.classes, groups], starts)
                out["rest"] = [keys[a:b][~there[a:b]] for a, b in zip(tokens.offsets[:-1], tokens.offsets[1:])]
                row += len(starts)
                yield out

    kind = rows.schema["id"].dataType.simpleString()
    fields = f"row long, id {kind}, held_out boolean, n_tokens long, n_head long, weight double, context double, rest array<bigint>"
    scored = stored(rows.mapInPandas(score, fields), "lm_scores")
    rest = scored.select("row", F.explode("rest").alias("key")).join(counts.select("key", "n"), "key", "left")
    seen = F.coalesce("n", F.lit(0))
    rest = rest.groupBy("row").agg(F.sum(F.log10(seen + 0.5)).alias("more"), F.count("n").alias("n_more"))
    weight = F.col("weight") + F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        (weight + F.col("context")).alias("score"),
    )
