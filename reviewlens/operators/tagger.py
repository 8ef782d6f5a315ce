"""A context-sensitive part-of-speech tagger (hidden Markov model) trained with Spark.

Words found in the lexicon keep their lexicon tag. Other words are tagged
from context: the model learns tag-to-tag transition counts from lexicon-tagged
text, and tag distributions of word shapes (case class plus the last one to
three letters) from lexicon words in that text; each token sequence is then
decoded with the Viterbi algorithm.

Training is Spark work: tokens are exploded, tagged by a lexicon join
(broadcast when its size is checked), regrouped per row, and counted with
aggregations. The model is small (tags squared transitions, and word shapes
of at most three letters), so it travels to the tasks with the
decoding function; decoding runs per row in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reviewlens.functions.text import DEFAULT_TAG
from reviewlens.operators.joins import lookup_join
from reviewlens.session import ship_package

START = "<s>"
# Tokens that the next shorter suffix counts for in a shape's tag distribution.
SUFFIX_WEIGHT = 2.0
SUFFIX_LENGTHS = (3, 2, 1, 0)


def _case_class(token: Column) -> Column:
    return (
        F.when(token.rlike("[0-9]"), F.lit("D"))
        .when(F.substring(token, 1, 1) != F.lower(F.substring(token, 1, 1)), F.lit("C"))
        .otherwise(F.lit("L"))
    )


def shape_keys(token: Column) -> Column:
    """Shape keys of a token, most specific first: case class and last 3, 2, 1, 0 letters."""
    case = _case_class(token)
    low = F.lower(token)
    return F.array(*[F.concat(case, F.lit(f"|{n}|"), F.expr("''") if n == 0 else F.substring(low, -n, n)) for n in SUFFIX_LENGTHS])


def _py_shape_keys(token: str) -> list[str]:
    case = "D" if any(ch.isdigit() for ch in token) else ("C" if token[:1] != token[:1].lower() else "L")
    low = token.lower()
    return [f"{case}|{n}|{low[-n:] if n else ''}" for n in SUFFIX_LENGTHS]


def lexicon_tagged(rows: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Per row: ``tokens`` and ``known`` (the lexicon tag of each token, null if unknown), in order.

    Tokens are exploded with their row number, tagged by a join and gathered
    back by row number alone (the keys travel with the tokens), so the row
    number never has to match a second evaluation of the input.
    """
    numbered = rows.select(*keys, "tokens").withColumn("_row", F.monotonically_increasing_id())
    exploded = numbered.select(*keys, "_row", F.posexplode_outer("tokens").alias("_pos", "token"))
    lookup = lexicon.select(F.col("word").alias("token"), "tag")
    tagged = lookup_join(exploded, lookup, "token", "left")
    item = F.when(F.col("_pos").isNotNull(), F.struct("_pos", "token", "tag"))
    regrouped = tagged.groupBy("_row").agg(*[F.first(k).alias(k) for k in keys], F.sort_array(F.collect_list(item)).alias("_t"))
    return regrouped.select(
        *keys,
        F.transform("_t", lambda s: s["token"]).alias("tokens"),
        F.transform("_t", lambda s: s["tag"]).alias("known"),
    )


@dataclass
class TaggerModel:
    """Tag set, tag-transition log probabilities and word-shape emission scores."""
    tags: list[str]
    log_transition: np.ndarray  # (len(tags) + 1) x len(tags); the last row is the start state
    shape_log_emission: dict  # shape key -> array of log P(shape | tag)-like scores over tags

    def _emission(self, token: str) -> np.ndarray:
        for key in _py_shape_keys(token):
            if key in self.shape_log_emission:
                return self.shape_log_emission[key]
        scores = np.full(len(self.tags), -np.inf)
        scores[self.tags.index(DEFAULT_TAG)] = 0.0
        return scores

    def decode(self, tokens: list[str], known: list[str | None]) -> list[str]:
        """Viterbi path; lexicon words keep their tag, unknown words are scored by shape.

        Known tags are fixed, so the best path splits at them: each run of
        unknown words is decoded between its known neighbours alone.
        """
        t = len(self.tags)
        index = {tag: i for i, tag in enumerate(self.tags)}
        tags = [tag if tag in index else None for tag in known]
        n, i = len(tokens), 0
        while i < n:
            if tags[i] is not None:
                i += 1
                continue
            j = i
            while j < n and tags[j] is None:
                j += 1
            before = self.log_transition[index[tags[i - 1]] if i > 0 else t]
            after = self.log_transition[:t, index[tags[j]]] if j < n else np.zeros(t)
            score = before + self._emission(tokens[i])
            back = []
            for k in range(i + 1, j):
                cand = score[:, None] + self.log_transition[:t]
                best = np.argmax(cand, axis=0)
                back.append(best)
                score = cand[best, np.arange(t)] + self._emission(tokens[k])
            state = int(np.argmax(score + after))
            path = [state]
            for best in reversed(back):
                state = int(best[state])
                path.append(state)
            for k, s in zip(range(i, j), reversed(path)):
                tags[k] = self.tags[s]
            i = j
        return tags


def train_tagger(tagged: DataFrame) -> TaggerModel:
    """Learn transitions and shape emissions from rows of (tokens, known) arrays."""
    pairs = tagged.select(
        F.explode(
            F.arrays_zip(
                F.concat(F.array(F.lit(START)), F.col("known")).alias("prev"),
                F.concat(F.col("known"), F.array(F.lit(None).cast("string"))).alias("cur"),
            )
        ).alias("p")
    ).select("p.prev", "p.cur")
    transitions = pairs.filter(F.col("prev").isNotNull() & F.col("cur").isNotNull()).groupBy("prev", "cur").count().collect()
    known_tokens = tagged.select(F.explode(F.arrays_zip("tokens", "known")).alias("k")).select("k.tokens", "k.known")
    shapes = (
        known_tokens.filter(F.col("known").isNotNull())
        .select(F.explode(shape_keys(F.col("tokens"))).alias("shape"), F.col("known").alias("tag"))
        .groupBy("shape", "tag")
        .count()
    )
    shape_rows = shapes.collect()  # bounded by the alphabet: a case class and at most three letters
    tags = sorted({r["cur"] for r in transitions} | {r["tag"] for r in shape_rows} | {DEFAULT_TAG})
    index = {tag: i for i, tag in enumerate(tags)}
    t = len(tags)
    counts = np.ones((t + 1, t))  # add-one smoothing
    for r in transitions:
        row = t if r["prev"] == START else index[r["prev"]]
        counts[row, index[r["cur"]]] += r["count"]
    log_transition = np.log(counts / counts.sum(axis=1, keepdims=True))
    tag_totals = np.ones(t)
    by_shape: dict[str, np.ndarray] = {}
    for r in shape_rows:
        by_shape.setdefault(r["shape"], np.zeros(t))[index[r["tag"]]] += r["count"]
        if r["shape"].split("|")[1] == "0":
            tag_totals[index[r["tag"]]] += r["count"]
    prior = tag_totals / tag_totals.sum()
    # P(tag | shape), each suffix smoothed toward the next shorter one and the empty one toward the prior. The
    # emission score is its log less log P(tag).
    smoothed: dict[str, np.ndarray] = {}
    for shape in sorted(by_shape, key=lambda x: int(x.split("|", 2)[1])):
        case, length, suffix = shape.split("|", 2)
        above = smoothed.get(f"{case}|{int(length) - 1}|{suffix[1:]}", prior)
        smoothed[shape] = (by_shape[shape] + SUFFIX_WEIGHT * above) / (by_shape[shape].sum() + SUFFIX_WEIGHT)
    emissions = {shape: np.log(p) - np.log(prior) for shape, p in smoothed.items()}
    return TaggerModel(tags, log_transition, emissions)


def decode_column(model: TaggerModel):
    """An Arrow-batched function of (tokens, known) giving the decoded tags of each row."""

    def decode(tokens: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([model.decode(list(a), list(b)) for a, b in zip(tokens, known)])

    return F.pandas_udf(decode, ArrayType(StringType()))


def tag_with_model(tagged: DataFrame, model: TaggerModel, keys: list[str]) -> DataFrame:
    """One row per token: keys, 0-based position, token and its decoded tag."""
    ship_package(tagged.sparkSession)
    decoded = tagged.withColumn("tags", decode_column(model)(F.col("tokens"), F.col("known")))
    return decoded.select(
        *keys, F.posexplode(F.arrays_zip("tokens", "tags")).alias("position", "p")
    ).select(*keys, F.col("position").cast("int").alias("position"), F.col("p.tokens").alias("token"), F.col("p.tags").alias("tag"))
