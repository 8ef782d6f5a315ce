"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.decontaminate import grams
from reviewlens.llm.native import among, let, lower_ascii, scratch, stored, text_of
from reviewlens.llm.toxicity import batches_of
from reviewlens.llm.words import mix, split_words
from reviewlens.session import ship_package

WORDS = 5  # words per shingle
SIMILARITY = 80  # per cent of the union that two linked sets share at least
SKETCH = 48  # hash values that a sketch retains
RUN = 3  # neighbouring retained values that make one key of the inverted lists
TEXT_BYTES = 2_000_000  # of texts whose shingles a task hashes at a time
LONG_LIST = 50  # members up to which those of a list are compared directly


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles; a text of fewer words has one of all its words."""
    for part in batches_of(texts, TEXT_BYTES):
        yield from _shingle_sets(texts[part], words)


def _shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    found = split_words(texts)
    grams = found.hashes.copy()
    for k in range(1, words):
        grams = mix(grams[: len(found.hashes) - k] * np.uint64(3) + found.hashes[k:]) if len(found.hashes) > k else grams[:0]
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1].view(np.int64))
        elif b > a:
            whole = hashlib.blake2b(found.hashes[a:b].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.int64)
        else:
            yield np.empty(0, np.int64)


def _sketched(words: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].tolist(), words))
            yield pd.DataFrame({
                "id": batch["id"],
                "n": [len(s) for s in sets],
                "signature": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [s[:k] for s in sets],
            })

    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": list(shingle_sets(batch["text"].tolist(), words))})

    return run


def _sets_in_sql(source: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` like those of ``_whole_sets``, from column expressions and with other hashes."""
    split = F.array_remove(F.split(lower_ascii(F.col("text")), r"[\x09-\x0D\x20]+"), "")
    one = lambda h: F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    several = lambda h: F.when(F.size(h) >= words, F.array_sort(F.array_distinct(grams(h, words, words)))).otherwise(one(h))
    return source.select("id", let(F.transform(split, lambda w: F.xxhash64(w)), several).alias("shingles"))


def _sets(source: DataFrame, words: int, in_sql: bool) -> DataFrame:
    if in_sql:
        return _sets_in_sql(source, words)
    return source.mapInPandas(_whole_sets(words), f"id {source.schema['id'].dataType.simpleString()}, shingles array<bigint>")


def _sketches(source: DataFrame, words: int, in_sql: bool) -> DataFrame:
    if in_sql:
        signature = F.unhex(F.md5(F.array_join(F.col("shingles").cast("array<string>"), ",")))
        sketch = F.slice("shingles", 1, SKETCH).alias("sketch")
        return _sets_in_sql(source, words).select("id", F.size("shingles").cast("long").alias("n"), signature.alias("signature"), sketch)
    return source.mapInPandas(_sketched(words, SKETCH), f"id {source.schema['id'].dataType.simpleString()}, n long, signature binary, sketch array<bigint>")


def _lists(nodes: DataFrame) -> DataFrame:
    """One row per key of a set: the hash of RUN neighbouring values of its sketch.

    Where two sets share a stretch of the union's sorted values, both have its keys. Of sets with a similarity of 0.8,
    48 values hold no shared run of three in 3 of 10 ** 8 cases. Sets below 48 values always share one, but for four
    values against five, so sets of up to five values also list their pairs.
    """
    run = lambda r: F.transform(F.sequence(F.lit(0), F.size("sketch") - r), lambda i: F.xxhash64(*(F.get("sketch", i + o) for o in range(r))))
    none = F.array().cast("array<bigint>")
    keys = F.concat(F.when(F.size("sketch") >= RUN, run(RUN)).otherwise(none), F.when(F.col("n").between(RUN, 5), run(2)).otherwise(none))
    return nodes.select("id", "n", F.explode(F.array_distinct(keys)).alias("key"))


def _likely(a: Column, b: Column, similarity: int) -> Column:
    """Whether two sketches leave the wanted similarity possible.

    The smallest values of both sketches together are the sketch of the union; the share of them in both sketches
    estimates the similarity. Six standard deviations below the wanted share are still let through.
    """
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    shared, size, wanted = F.size(F.array_intersect(union, F.array_intersect(a, b))), F.size(union), similarity / 100
    return shared >= size * wanted - 6 * F.sqrt(size * (wanted * (1 - wanted)))


def _confirmed(pairs: DataFrame, nodes: DataFrame, source: DataFrame, words: int, similarity: int, in_sql: bool) -> DataFrame:
    """Those of the candidate pairs whose whole sets are similar enough."""
    side = lambda df, c, value: df.select(F.col("id").alias(c), F.col(value).alias(f"{value}_{c}"))
    likely = pairs.join(side(nodes, "a", "sketch"), "a").join(side(nodes, "b", "sketch"), "b")
    likely = stored(likely.where(_likely(F.col("sketch_a"), F.col("sketch_b"), similarity)).select("a", "b"), "likely_pairs")
    ids = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    sets = stored(_sets(among(source, ids), words, in_sql).dropDuplicates(["id"]), "shingle_sets")
    both = likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return both.withColumn("shared", shared).where(100 * F.col("shared") >= similarity * union).select("a", "b")


def _by_rare_shingles(sets: DataFrame, similarity: int) -> DataFrame:
    """One row (``id``, ``key``, ``place``) for each of a set's rarest shingles, so many that similar sets must share one.

    Sets that share the wanted part can't differ in all of the first n - ceil(part * n) + 1 shingles, in whatever
    order all sets are sorted. Rarest first, passages that many documents repeat come last and bring nobody together.
    """
    shingles = sets.select("id", F.explode("shingles").alias("key"))
    spread = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("sets"))
    order = F.array_sort(F.collect_list(F.struct("sets", "key")))
    ranked = shingles.join(spread, "key").groupBy("id").agg(order.alias("shingles"))
    n = F.size("shingles")
    first = F.slice("shingles", F.lit(1), n - F.ceil(n * F.lit(similarity) / 100).cast("int") + 1)
    return ranked.select("id", F.posexplode(first).alias("place", "x")).where("x.sets > 1").select("id", "place", "x.key")


def _across(lists: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a list's members that are in different groups and can still be similar.

    Both sets must hold the shingles that the pair has to share; with ``place``, they must do so from the common one on.
    """
    left, right = (lists.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "component", "place"))) for s in "ab")
    wanted = similarity * (F.col("n_a") + F.col("n_b"))
    near = ((100 + similarity) * (F.col("n_a") - F.col("place_a")) >= wanted) & ((100 + similarity) * (F.col("n_b") - F.col("place_b")) >= wanted)
    pairs = left.join(right, "key").where((F.col("component_a") < F.col("component_b")) & near)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _groups(source: DataFrame, words: int, similarity: int, in_sql: bool) -> DataFrame:
    """``id``, ``n`` and ``component_id`` of every row of ``source``."""
    rows = stored(_sketches(source, words, in_sql), "sketches")
    nodes = stored(rows.where("n > 0 and id is not null").groupBy("signature").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "distinct_sets")

    lists = _lists(nodes)
    heads = lists.groupBy("key").agg(F.min(F.struct("id", "n")).alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1")
    heads = stored(heads.select("key", F.col("head.id").alias("a"), F.col("head.n").alias("n_a")), "list_heads")
    near = lambda x, y: 100 * F.least(x, y) >= similarity * F.greatest(x, y)
    members = stored(lists.join(heads, "key"), "list_members")
    stars = members.where((F.col("id") != F.col("a")) & near(F.col("n"), F.col("n_a"))).select("a", F.col("id").alias("b")).distinct()
    groups = components(_confirmed(stars, nodes, source, words, similarity, in_sql))

    placed = members.join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    apart = stored(placed.join(split.where("low < high").select("key", "members"), "key"), "split_lists")
    crowded = stored(apart.where(F.col("members") > LONG_LIST).select("id", "n", "component").distinct(), "crowded_sets")
    texts = among(source, crowded).join(crowded, "id", "left_semi").dropDuplicates(["id"])
    sets = stored(_sets(texts, words, in_sql), "shingle_sets")
    rare = stored(_by_rare_shingles(sets, similarity).join(crowded, "id"), "rare_shingles")
    rest = _across(apart.where(F.col("members") <= LONG_LIST).withColumn("place", F.lit(0)), similarity).union(_across(rare, similarity)).distinct()
    rest = rest.join(stars, ["a", "b"], "left_anti")
    more = _confirmed(rest, nodes, source, words, similarity, in_sql)
    for c in "ab":
        more = more.join(groups.select(F.col("id").alias(c), "component"), c, "left").withColumn(c, F.coalesce("component", c)).drop("component")
    merged = components(more)

    final = nodes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    final = final.join(merged.select(F.col("id").alias("component"), F.col("component").alias("top")), "component", "left")
    final = final.select("signature", F.coalesce("top", "component").alias("component"))
    return rows.join(final, "signature", "left").withColumn("component_id", F.coalesce("component", "id"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: int = SIMILARITY,
    in_sql: bool = False,
) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case. Two documents are linked if they share at
    least ``similarity`` per cent of the shingles that either has. Groups are all that is linked, also through others.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (true for that document). Texts of fewer words than a shingle are one shingle; null and empty texts have
    none and stay alone. Rows that share an id must share their text; a row without an id is only grouped with equal
    sets. Other columns are ignored. A ``similarity`` below 80 is refused, as sketches could miss links there.

    Equal sets are first reduced to one node. Inverted lists of retained sketch values then link every member of a
    list to the list's smallest id, which settles large groups of copies without comparing all their pairs. Only
    members of a list that are still apart after that are compared with each other; those of long lists, which come from
    passages that many documents repeat, meet by their rarest shingles instead.

    With ``in_sql``, shingles come from column expressions, and no Python runs on the executors.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be {SIMILARITY} per cent or more")
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    with scratch(docs.sparkSession):
        found = _groups(source, words, similarity, in_sql)
        found = found.select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        )
        return stored(found, "near_duplicates", result=True)
