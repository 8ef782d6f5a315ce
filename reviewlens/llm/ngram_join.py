"""Similarity join of documents on word n-grams, with combinations of tokens as keys where single ones are too frequent.

Here a token is a word shingle. Of two sets that share enough tokens, the first ones in any common order can't all
differ. So only these prefixes are indexed. A token that many sets hold brings too many of them together. Such tokens
are therefore listed in pairs, and the prefix grows by what that costs: a pair is lost with one of its two tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.native import among, scratch, stored, text_of
from reviewlens.llm.near_dedup import SIMILARITY, WORDS, shingle_sets
from reviewlens.llm.words import mix
from reviewlens.session import ship_package

EXTRA = 20  # one token in so many is added to the first prefixes, which must then share as many
RARE = 4_000  # sets that may hold a token which is listed alone
HEADS = 3  # central sets that a set is compared with before all its pairs are looked for
TAKEN = 2  # frequent tokens per combination
SPREAD = 8  # tokens of a set per bucket; combinations stay within a bucket, which bounds their number
PARITY_BITS = 256  # of a set's parity sketch, kept as 64-bit numbers
BLOCK_SHINGLES = 2_000_000  # of sets in a block, about, when all sets of a group are compared
PARITIES = [f"parity_{i}" for i in range(PARITY_BITS // 64)]


def _needed(n, similarity: int):
    """Tokens of a set of ``n`` that can't all be missing from a similar one."""
    return n - -(-n * similarity // 100) + 1


def _read(words: int, similarity: int):
    """Size, digest and first tokens, by value, of every text's set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].tolist(), words))
            yield pd.DataFrame({
                "id": batch["id"],
                "n": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "first": [s[: _needed(len(s), similarity) + len(s) // EXTRA] for s in sets],
            })

    return run


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """One row for each set: that of the smallest id. Only copies are shuffled with their tokens."""
    sets = rows.groupBy("digest").agg(F.min("id").alias("top"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    copies = stored(rows.select("id", "digest").join(sets, "digest").where("id <> top").select("id"), "copied_sets")
    usable = rows.where("n > 0 and id is not null").select("id", "n", "first")
    return among(usable, copies, how="left_anti").union(among(usable, copies).join(copies, "id", "left_anti"))


def _lists(sets: DataFrame) -> DataFrame:
    """``id``, ``key`` and ``weight`` for all shared tokens of the first prefixes.

    Prefixes with some extra tokens share as many tokens and one more. Sets with fewer shared ones are left out. The
    weight tells how common a set's tokens are: in a group of near copies, it is highest for the text they come from.
    """
    tokens = sets.select("id", "n", F.explode("first").alias("key"))
    spread = stored(tokens.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared_tokens")
    shared = stored(among(tokens, spread, "key").join(spread, "key"), "token_lists")
    enough = shared.groupBy("id").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"), F.sum("sets").alias("sets"))
    enough = enough.where(F.col("shared") > F.floor(F.col("n") / EXTRA)).select("id", (F.col("sets") / F.col("n")).alias("weight"))
    return shared.select("id", "key").join(enough, "id")


def _confirmed(pairs: DataFrame, source: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` whose whole sets are similar enough. Texts are smaller than their sets."""
    pairs = stored(pairs, "candidate_pairs")
    texts = among(source, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()).dropDuplicates(["id"])
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, which = np.unique(np.concatenate([batch["a"], batch["b"]]), return_inverse=True)
            texts, first = pd.concat([batch["text_a"], batch["text_b"]]).tolist(), np.empty(len(known), np.int64)
            first[which] = np.arange(len(which))
            sets = list(shingle_sets([texts[i] for i in first], words))
            left, right = which[: len(batch)], which[len(batch) :]
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(left, right)])
            size = np.array([len(sets[i]) + len(sets[j]) for i, j in zip(left, right)])
            yield batch.loc[100 * shared >= similarity * (size - shared), ["a", "b"]]

    kind = source.schema["id"].dataType.simpleString()
    return stored(pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(compare, f"a {kind}, b {kind}"), "links")


def _combined(tokens: np.ndarray, needed: int, n: int, similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the pairs of frequent tokens, in their order, of which a similar set must hold one.

    With each comes the number of these tokens that can be shared if no earlier pair is: all from the pair's second one
    on, and one for each bucket.

    Within a bucket, a pair is left until all tokens but one are missing. The number of buckets depends on the size of
    a set, which grows by steps: 1.25 times for a similarity of 80, twice for 50. Similar sets are at most one step apart,
    so each lists its pairs for its own step and for the next.
    """
    growth = 100 / min(similarity, SIMILARITY)
    step = int(np.log(n) / np.log(growth) + 1e-9)  # whole powers must not fall below their step
    found, rest = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    if n * similarity <= 100:  # such a set and one of two tokens are similar by a single one
        found, rest = [tokens], [np.full(len(tokens), n)]
    for level in (step, step + 1):
        buckets = max(1, int(growth**level) // SPREAD)
        bucket = tokens % np.uint64(buckets)
        _, where, counts = np.unique(bucket, return_inverse=True, return_counts=True)
        order = np.argsort(where, kind="stable")
        rank = np.empty(len(tokens), np.int64)
        rank[order] = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
        last = int(np.searchsorted(np.cumsum(rank >= TAKEN - 1), needed)) + 1
        groups = np.split(order, np.cumsum(counts)[:-1])
        pairs = [x for g in groups for x in combinations(g[g < last].tolist(), TAKEN)]
        if pairs:
            taken = tokens[np.array(pairs)]
            rest.append(len(tokens) - np.array(pairs)[:, 1] + buckets)
            found.append(mix(mix(taken[:, 0] + np.uint64(level)) * np.uint64(3) + taken[:, 1]))
    return np.concatenate(found), np.concatenate(rest)


def _parities(tokens: np.ndarray) -> np.ndarray:
    """Whether each of PARITY_BITS classes holds an odd number of the tokens, packed into 64-bit numbers.

    A token that only one of two sets holds changes one bit, so the sets differ in at least as many tokens as bits.
    """
    odd = np.bincount((tokens.view(np.uint64) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _keys(similarity: int):
    """The keys under which a set is listed: its rarest tokens alone, and the frequent ones that it needs besides.

    ``rest`` is the number of tokens that it can share with a set if this is the first key they share.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, n, sets, tokens in zip(batch["id"], batch["n"], batch["sets"], batch["tokens"]):
                needed, single = _needed(n, similarity), int(np.searchsorted(sets, RARE, "right"))
                alone = np.flatnonzero(sets[: min(single, needed)] > 1)
                keys, rest = tokens[alone], n - alone
                if single < needed:
                    more, left = _combined(tokens[single:].view(np.uint64), needed - single, n, similarity)
                    keys, rest = np.concatenate([keys, more.view(np.int64)]), np.concatenate([rest, left])
                yield pd.DataFrame({"id": id_, "n": n, "key": keys, "rest": rest, **dict(zip(PARITIES, _parities(tokens)))})

    return run


def _rare_lists(open_sets: DataFrame, source: DataFrame, words: int, similarity: int) -> DataFrame:
    """The keys of these sets (``id``), by how many of them hold a token.

    Tokens that only one set holds can't be shared, which rules out most sets.
    """
    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "token": list(shingle_sets(batch["text"].tolist(), words))})

    kind = source.schema["id"].dataType.simpleString()
    texts = among(source, open_sets).join(open_sets.select("id"), "id", "left_semi").dropDuplicates(["id"])
    tokens = stored(texts.mapInPandas(whole, f"id {kind}, token array<bigint>"), "open_sets").select("id", F.explode("token").alias("token"))
    spread = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets"))
    ordered = F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("x")
    sets = tokens.join(spread, "token").groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sets") > 1).alias("shared"), ordered)
    sets = sets.where(100 * F.col("shared") >= similarity * F.col("n")).select("id", "n", F.col("x.sets").alias("sets"), F.col("x.token").alias("tokens"))
    return stored(sets.mapInPandas(_keys(similarity), f"id {kind}, n long, key long, rest long, " + ", ".join(f"{p} long" for p in PARITIES)), "combined_lists")


def _split(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose sets are in several groups, with each set's ``component``."""
    placed = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(several.select("key"), "key", "left_semi"), "split_lists")


def _central(lists: DataFrame) -> DataFrame:
    """Of each list, the set that can share most from there on. In a group of near copies, it has the fewest edits."""
    return lists.groupBy("key").agg(F.max_by(F.struct(*lists.columns), F.struct("rest", "id")).alias("x")).select("x.*")


def _across(left: DataFrame, right: DataFrame, similarity: int, order: str = "<") -> DataFrame:
    """Pairs of listed sets in different groups that share a key and can still be similar.

    The parities tell two copies of one text with different edits apart without reading the sets.
    """
    side = lambda lists, s: lists.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "rest", "component", *PARITIES)))
    size = F.col("n_a") + F.col("n_b")
    possible = (100 + similarity) * F.least("rest_a", "rest_b") >= similarity * size
    differing = sum(F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES)
    near = (100 + similarity) * differing <= (100 - similarity) * size
    pairs = side(left, "a").join(side(right, "b"), "key").where(F.expr(f"component_a {order} component_b") & possible & near)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: int) -> Iterator[np.ndarray]:
    """For each left set, which of the right ones are similar enough.

    A token lists the right sets that hold it, or those without it where these are fewer, as in groups of near copies.
    """
    sizes, tokens, every = np.array([len(s) for s in right]), np.concatenate(right), np.arange(len(right))
    order = np.argsort(tokens, kind="stable")
    holders = np.repeat(every, sizes)[order]
    known, starts = np.unique(tokens[order], return_index=True)
    ends = np.append(starts[1:], len(tokens))
    frequent = 2 * (ends - starts) > len(right)
    without = {i: np.setdiff1d(every, holders[starts[i] : ends[i]], assume_unique=True) for i in np.flatnonzero(frequent).tolist()}
    for s in left:
        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
        at = at[known[at] == s]
        often, rare = at[frequent[at]], at[~frequent[at]]
        more = [holders[a:b] for a, b in zip(starts[rare].tolist(), ends[rare].tolist())]
        less = [without[i] for i in often.tolist()]
        shared = np.full(len(right), len(often))
        if more:
            shared += np.bincount(np.concatenate(more), minlength=len(right))
        if less:
            shared -= np.bincount(np.concatenate(less), minlength=len(right))
        yield 100 * shared >= similarity * (len(s) + sizes - shared)


def _degrees(nodes: DataFrame, source: DataFrame, words: int, similarity: int) -> DataFrame:
    """``id`` and ``n_links`` of the sets with links: how many others are similar enough.

    ``nodes`` has ``id``, ``n`` and ``component`` of every set. Links stay within a group, and two sets alone in one are
    linked. Sets of larger groups are dealt into blocks of bounded size, and every two blocks of a group are compared.
    """
    groups = nodes.where("id is not null").groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    linked = stored(nodes.join(groups.where("sets > 1"), "component").select("id", "component", "sets", "blocks"), "linked_sets")
    large = linked.where("sets > 2").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    texts = among(source, large).dropDuplicates(["id"]).join(large, "id")
    other = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = other.select("id", "text", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sets, links = list(shingle_sets(rows["text"].tolist(), words)), np.zeros(len(rows), np.int64)
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        left, right = np.flatnonzero(rows["own"] == low), np.flatnonzero(rows["own"] == high)
        if len(left) and len(right):
            for i, near in zip(left, _similar([sets[i] for i in left], [sets[i] for i in right], similarity)):
                links[i] += near.sum()
                if low < high:
                    links[right] += near
        return pd.DataFrame({"id": rows["id"], "n_links": links - (low == high)})  # a set is no link of its own

    kind = source.schema["id"].dataType.simpleString()
    counted = dealt.groupBy("component", "low", "high").applyInPandas(count, f"id {kind}, n_links long")
    counted = counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return stored(counted.union(linked.where("sets = 2").select("id", F.lit(1).cast("long").alias("n_links"))), "link_counts")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """Join documents that share at least ``similarity`` per cent of the word shingles that either has.

    Words are what stands between ASCII white space, with A-Z in lower case. Texts of fewer words than a shingle are one
    shingle. Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, its own included) and ``n_links``, the number of other sets that its set is similar to; equal sets count once.

    Equal sets are one node. Nodes first meet by the smallest hashes of their tokens; each is compared with the most
    central one of most of its lists, or else the next two, which settles groups of near copies without comparing all their pairs. Nodes that
    share lists but are still apart then get keys by the frequency of their tokens. They are compared with the most central
    one under each key, and all pairs of sets that are apart even then are compared. Links are counted within the groups
    that result, where every set is compared with all others.

    Null and empty texts have no shingles and stay alone. Rows that share an id must share their text; a row without an
    id is only grouped with equal sets. Other columns are ignored.
    """
    if not 50 <= similarity <= 100:
        raise ValueError("similarity must be from 50 to 100 per cent")
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    with scratch(spark):
        rows = stored(source.mapInPandas(_read(words, similarity), f"id {kind}, n long, digest binary, first array<bigint>"), "set_prefixes")
        with scratch(spark):
            lists = stored(_lists(_distinct_sets(rows)), "viable_lists", result=True)
        with scratch(spark):
            heads = lists.groupBy("key").agg(F.max_by("id", F.struct("weight", "id")).alias("head"))
            votes = lists.join(heads, "key").where("id <> head").groupBy("id", "head").agg(F.count(F.lit(1)).alias("votes"))
            turn = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("votes"), "head")).alias("turn")
            votes = stored(votes.select(F.col("head").alias("a"), F.col("id").alias("b"), turn).where(F.col("turn") <= HEADS), "list_heads")
            links = _confirmed(votes.where("turn = 1").select("a", "b"), source, words, similarity)
            again = votes.where("turn > 1").join(links.select("b"), "b", "left_anti").select("a", "b")
            links = stored(links.union(_confirmed(again, source, words, similarity)), "first_links", result=True)
        with scratch(spark):
            groups = components(links)
            placed = lists.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
            split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            apart = stored(placed.join(split.select("key"), "key", "left_semi").select("id").distinct(), "sets_apart")
            rare = _rare_lists(apart, source, words, similarity)
            lists = _split(rare, groups)
            links = stored(links.union(_confirmed(_across(_central(lists), lists, similarity, "<>"), source, words, similarity)), "central_links")
            lists = _split(rare, components(links))
            more = _confirmed(_across(lists, lists, similarity), source, words, similarity)
            links = stored(links.union(more).distinct(), "all_links", result=True)
        groups = components(links)
        nodes = rows.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"))
        nodes = stored(nodes.join(groups, "id", "left").select("digest", "id", "n", F.coalesce("component", "id").alias("component")), "set_groups")
        nodes = nodes.join(_degrees(nodes, source, words, similarity), "id", "left").select("digest", "component", "n_links")
        found = rows.select("id", "n", "digest").join(nodes, "digest", "left").select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        )
        return stored(found, "similar_documents", result=True)
