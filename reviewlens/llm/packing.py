"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import stored, text_of
from reviewlens.llm.words import split_words
from reviewlens.session import ship_package

CAPACITY = 2048  # tokens per sequence
END = 0  # id that closes every document
GROUP = 20_000  # pieces packed by one task; the last bins of a group are the only ones left open
CACHED_WORDS = 400_000  # words whose ids a worker keeps
TEXTS = 1_000  # texts tokenized at a time

# The pre-tokenizer under which no token crosses white space, so that words can be encoded one by one.
BY_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words of printable ASCII (but for apostrophes and the marks of special tokens) and Latin letters: their normal form
# is plain lower case, and this pattern splits them as the one above does.
_PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


class TextEncoder:
    """Token ids of whole texts by a tokenizer file, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        splits = (kind.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = splits[0].get("pattern") == {"Regex": BY_WORD} and kind["model"]["type"] == "BPE"
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = {c: letters.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self.cache: dict[int, bytes] = {}

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            parts = _PARTS.findall(word.lower())
            ids = [t.id for p in parts for t in self.tokenizer.model.tokenize(p.translate(self.bytes))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; every distinct word of the batch is encoded once."""
        if not self.by_word:
            for text in texts:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            return
        words = split_words(texts, lower=False)
        keys, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        found = []
        for key, i in zip(keys.tolist(), first.tolist()):
            ids = self.cache.get(key)
            if ids is None:
                ids = self._word(words.word(i).decode("utf-8", "surrogatepass"))
                if len(self.cache) < CACHED_WORDS:
                    self.cache[key] = ids
            found.append(ids)
        pool = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            own = which[a:b]
            n = sizes[own]
            ends = np.cumsum(n)
            yield pool[np.arange(ends[-1] if len(n) else 0) + np.repeat(begins[own] - ends + n, n)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, rows = batch.iloc[at : at + TEXTS], []
                for row, ids in enumerate(encoder.encode(part["text"].tolist())):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start : start + capacity]
                        rows.append((row, k, start, len(piece), zlib.crc32(piece.tobytes())))
                out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
                out.insert(0, "id", part["id"].to_numpy()[out.pop("row")])
                yield out

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, the end id included."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(_pieces(tokenizer, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, given in the order of packing.

    A piece goes where the sum over gaps of (open bins with that gap) squared becomes smallest: into an open bin or a
    new one. That keeps bins with many different gaps at hand, so that later pieces fill them exactly.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open bins by gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i, n in enumerate(lengths.tolist()):
        change = 2 * (count[: capacity - n + 1] - count[n:]) + 2  # from gap g to gap g - n
        change[0] = 1 - 2 * count[n]  # a full bin is not open
        change[count[n:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + n
        new = 2 * count[capacity - n] + 1 if n < capacity else 0
        if change[gap - n] <= new:
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            chosen, gap, used = used, capacity, used + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > n:
            open_bins[gap - n].append(chosen)
            count[gap - n] += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; by default the word-level BPE in the
    folder named by TOKENIZER_DIR. Each document is its ids and one id 0. Only documents longer than a sequence are cut.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there; sequences have no gaps). Null and empty texts are the end id alone. Repeated rows and ids are packed as
    often as they come; an empty table gives no rows; other columns are ignored.

    Pieces are spread evenly over groups of about ``GROUP``, and each group is packed in one task, longest pieces
    first. Groups don't share sequences, which costs at most a few open sequences per group.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(tokenized_pieces(docs, tokenizer, id_col, text_col, capacity), "token_pieces")
    groups = pieces.count() // GROUP + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
        bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=bins + (group["part"].to_numpy().astype(np.int64) << 32), offset=offsets).drop(columns="part")

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).cast("int")
    packed = pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, f"{fields}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
