"""Languages of web pages from their text, declared language, address suffix and host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import let, stored, text_of
from reviewlens.llm.toxicity import batches_of
from reviewlens.session import ship_package

BUCKETS = 1 << 14  # hashed trigrams of bytes
ROWS_PER_LANGUAGE = 1_000  # labelled texts of each language that the trigram model counts
SURE_AFTER = 60  # trigrams next to each other say much the same: more of them than this add no certainty
HOST_WEIGHT, SUFFIX_WEIGHT = 5.0, 20.0  # pages that the level above counts for in a host's and in a suffix's prior
DECLARED = r"(?i)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*[\"']?\s*([a-z]{2,3})\b"

_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.I | re.S)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def visible_text(page: str) -> str:
    """The text between a page's tags, without scripts, styles and comments."""
    return html.unescape(_HIDDEN.sub(" ", page))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the hashed trigrams of all texts, two spaces added to each, and where each text's begin."""
    encoded = [b" " + t.encode("utf-8", "surrogatepass") + b"  " for t in texts]
    data = _LOWER[np.frombuffer(b"".join(encoded) + b"  ", np.uint8)]
    starts = np.cumsum([0, *map(len, encoded)])[:-1]
    return (data[:-2] * 66_049 + data[1:-1] * 257 + data[2:]) * 2_654_435_761 % (1 << 32) >> 18, starts


class TrigramModel:
    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((BUCKETS, len(self.languages)), 0.5)
        for k, language in enumerate(self.languages):
            found, _ = _trigrams([t for t, own in zip(texts, languages) if own == language])
            counts[:, k] += np.bincount(found, minlength=BUCKETS)
        self.logs = np.log(counts / counts.sum(0))

    def log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """One row per text: its log likelihood in each language, as of at most SURE_AFTER independent trigrams."""
        found, starts = _trigrams(texts)
        sizes = np.diff(np.append(starts, len(found)))
        return np.add.reduceat(self.logs[found], starts) * (np.minimum(sizes, SURE_AFTER) / sizes)[:, None]


def _shares(values: Column) -> Column:
    """Probabilities from log weights."""
    raised = let(F.array_max(values), lambda top: F.transform(values, lambda v: F.exp(v - top)))
    return let(raised, lambda r: let(F.aggregate(r, F.lit(0.0), lambda a, b: a + b), lambda s: F.transform(r, lambda v: v / s)))


def _smoothed(n: str, above: Column, weight: float) -> Column:
    total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.zip_with(F.col(n), above, lambda own, up: (own + weight * up) / (t + weight)))


def page_languages(
    pages: DataFrame, docs: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE,
) -> DataFrame:
    """The most probable language of each page, given all evidence.

    The text's likelihood comes from trigrams counted in labelled ``docs`` (about ``rows_per_language`` different
    ones of each language, chosen by a hash of the text). Every page then counts towards its host, its address suffix and its declared
    language by what its text says. A host's prior is smoothed towards its suffix's, and that towards the prior of all
    pages. The posterior is likelihood times host prior times the chance of that declaration in pages of the language.

    Returns one row per page: the id column, ``host``, ``declared``, ``text_lang`` (by text alone), ``lang`` and
    ``probability``. Pages without address or declaration share the empty one; pages without text go by the rest.
    Repeated rows are each counted and returned; other columns are ignored. Without labelled texts, ``lang`` is null.
    """
    ship_package(pages.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull()).select(text_of(text_col).alias("text"), F.col(lang_col).alias("lang"))
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02)  # copies have one hash, so they count and enter once
    counts = {r["lang"]: max(r["n"], 1) for r in known.groupBy("lang").agg(texts.alias("n")).collect()}
    bound = F.lit(1.0)
    for language, n in counts.items():  # a share of each language that keeps the sample near its bound
        bound = F.when(F.col("lang") == language, F.lit(rows_per_language / n)).otherwise(bound)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < bound * 1_000_000).dropDuplicates().toPandas()
    model = TrigramModel(sample["text"].tolist(), sample["lang"].tolist())
    languages = model.languages
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [visible_text(t) for t in batch]
            yield pd.Series([row for part in batches_of(texts) for row in shared.value.log_likelihoods(texts[part])], dtype=object)

    host = F.lower(F.regexp_extract(text_of(url_col), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"),
        host.alias("host"),
        F.lower(F.regexp_extract(text_of(html_col), DECLARED, 1)).alias("declared"),
        likelihoods(text_of(html_col)).alias("text"),
    )
    if not languages:
        none = F.lit(None).cast("string")
        return rows.select(F.col("id").alias(id_col), "host", "declared", none.alias("text_lang"), none.alias("lang"), F.lit(None).cast("double").alias("probability"))
    rows = stored(rows.withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)), "page_evidence")

    shares = rows.select("host", "suffix", "declared", _shares(F.col("text")).alias("p"))
    sums = F.array(*(F.sum(F.col("p")[k]) for k in range(len(languages))))
    hosts = stored(shares.groupBy("host", "suffix").agg(sums.alias("n")), "host_languages")
    add = F.array(*(F.sum(F.col("n")[k]) for k in range(len(languages))))
    every = hosts.agg(add.alias("n")).first()["n"]
    every = np.array([x or 0.0 for x in every]) + 1.0
    prior = F.array(*(F.lit(float(x)) for x in every / every.sum()))
    suffixes = hosts.groupBy("suffix").agg(add.alias("n")).select("suffix", _smoothed("n", prior, SUFFIX_WEIGHT).alias("above"))
    priors = hosts.join(suffixes, "suffix").select("host", _smoothed("n", F.col("above"), HOST_WEIGHT).alias("prior"))
    said = shares.groupBy("declared").agg(sums.alias("said"))
    chance = F.zip_with("said", F.array(*(F.lit(float(x)) for x in every)), lambda n, all_: (n + 0.5) / (all_ + 1))

    joined = rows.join(priors, "host").join(said.select("declared", chance.alias("chance")), "declared")
    evidence = F.zip_with(F.zip_with("text", "prior", lambda t, p: t + F.log(p)), "chance", lambda t, c: t + F.log(c))
    names = F.array(*(F.lit(x) for x in languages))
    best = lambda p: names[F.array_position(p, F.array_max(p)).cast("int") - 1]
    joined = joined.withColumn("posterior", _shares(evidence))
    return joined.select(
        F.col("id").alias(id_col), "host", "declared", best(F.col("text")).alias("text_lang"), best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability")
    )
