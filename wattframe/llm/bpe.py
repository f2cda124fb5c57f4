"""Encode text to byte-pair tokens and back, as a tokenizer file states it.

The file is the JSON of a lower-casing word-level BPE: text is composed (NFC)
and lowered, split into runs of letters, single digits, runs of symbols and a
few English endings; each word is spelled in bytes, ends with a marker, and
its parts are merged by rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.byte_hashes import gather
from wattframe.llm.common import give_back_memory

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SHORT = 64  # bytes; longer words keep their pairs in a heap
NEVER = 1 << 30
CACHED = 300_000  # stretches of text in a worker's memory, some 100 MB
GROUP = 1 << 21  # characters whose new words are encoded together


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it is visible, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordBpe:
    """The tokenizer of one file's text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.ranks = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(merges)}
        left, right, self.merged = np.array(merges, np.int64).T
        self.by_pair = np.argsort(left << 32 | right)
        self.pairs = (left << 32 | right)[self.by_pair]
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters])
        self.last = np.array([vocab[x + end] for x in letters])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.flat, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours; NEVER where there is none."""
        pair = left << 32 | right & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.by_pair[at], NEVER)

    def merge_short(self, spelled: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge many short words at once, a row of parts and a row of neighbours' ranks for each.

        In every round each row's least rank is found, the boundary there is
        deleted, and the ranks on both sides of it are looked up again.  Gives
        the rows that end in a round and their parts, which -1 may follow.
        """
        n, width = spelled.shape
        rows = np.arange(n)
        parts = np.where(np.arange(width) < sizes[:, None], self.inner[spelled], -1)
        parts[rows, sizes - 1] = self.last[spelled[rows, sizes - 1]]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            least = ranks.min(axis=1, initial=NEVER)
            go = least < NEVER
            if not go.all():
                yield rows[~go], parts[~go]
                parts, ranks, rows, least = parts[go], ranks[go], rows[go], least[go]
            if not len(rows):
                return
            at, each = ranks.argmin(axis=1), np.arange(len(rows))
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
            parts[each, at] = self.merged[least]
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), -1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < ranks.shape[1])
                i, j = each[ok], side[ok]
                ranks[i, j] = self.rank(parts[i, j], parts[i, j + 1])

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for a word of any length, with a heap of pairs instead of a scan."""
        parts = [*self.inner[[*word[:-1]]].tolist(), int(self.last[word[-1]])]
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, whole, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j == n or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = whole, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (pair := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(heap, (*self.ranks[pair], a, *pair))
        return np.array([p for p in parts if p >= 0])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' tokens one after another, and where each word's begin and the last one's end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order, counts, tokens = [], [], []
        for low, width in ((0, 8), (8, 16), (16, 32), (32, SHORT)):
            own = np.flatnonzero((sizes > low) & (sizes <= width))
            spelled = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in own]), np.uint8).reshape(-1, width)
            for rows, parts in self.merge_short(spelled, sizes[own]):
                order.append(own[rows])
                counts.append((parts >= 0).sum(axis=1))
                tokens.append(parts[parts >= 0])
        for i in np.flatnonzero(sizes > SHORT):
            order.append(np.array([i]))
            tokens.append(self.merge_long(words[i]))
            counts.append(np.array([len(tokens[-1])]))
        if not order:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        place, count = np.argsort(np.concatenate(order)), np.concatenate(counts)
        flat = gather(np.concatenate(tokens), np.append(0, np.cumsum(count)), place)
        return flat, np.append(0, np.cumsum(count[place]))

    def learn(self, chunks: list[str]) -> None:
        """Encode stretches that have just been numbered."""
        words, sequence, ends = Numbers(), [], []
        for chunk in chunks:
            if chunk.isalpha():
                sequence.append(words[chunk])
            else:
                sequence += map(words.__getitem__, WORDS.findall(chunk))
            ends.append(len(sequence))
        flat, starts = self.encode_words([w.encode() for w in words])
        sequence = np.array(sequence, np.int64)
        total = np.append(0, np.cumsum(starts[sequence + 1] - starts[sequence]))
        self.starts = np.concatenate([self.starts, self.starts[-1] + total[ends]])
        self.flat = np.concatenate([self.flat, gather(flat, starts, sequence).astype(np.int32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens in it become those tokens."""
        if len(self.known) > CACHED:
            self.forget()
        learned = len(self.known)
        pieces, special_after = [], []
        for text in texts:
            start = 0
            for m in self.split_special.finditer(text):
                pieces.append(self.numbered(text[start : m.start()]))
                special_after.append(self.special[m[0]])
                start = m.end()
            pieces.append(self.numbered(text[start:]))
            special_after.append(None)
        self.learn(list(islice(self.known, learned, None)))
        out, own = [], []
        for numbers, special in zip(pieces, special_after):
            own.append(gather(self.flat, self.starts, numbers))
            if special is not None:
                own.append(np.array([special], np.int32))
            else:
                out.append(np.concatenate(own) if len(own) > 1 else own[0])
                own = []
        return out

    def numbered(self, text: str) -> np.ndarray:
        """The numbers of the stretches between spaces; new ones get theirs here."""
        # sigma is lowered alike everywhere, also at the end of a word
        chunks = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().replace("\n", " ").split(" ")
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, end markers included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def in_groups(texts: list[str]) -> Iterator[slice]:
    """Ranges of the texts that hold some GROUP characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@lru_cache(maxsize=2)
def tokenizer(file: str) -> WordBpe:
    """One tokenizer a Python worker, read from the copy that Spark hands to every executor."""
    with open(SparkFiles.get(file), encoding="utf-8") as f:
        return WordBpe(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """``key`` and ids (array of int) of every row's whole text, and with ``decode`` the text that the ids stand for.

    Null and empty texts have no ids and decode to an empty text.  Repeated
    rows are encoded each.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(name)
        try:
            for batch in batches:
                texts = batch.column("body").to_pylist()
                for rows in in_groups(texts):  # small results, whatever the batch holds
                    ids = bpe.encode(texts[rows])
                    ends = np.cumsum([0, *map(len, ids)])
                    out = {"doc": batch.column("doc")[rows], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))}
                    if decode:
                        out["decoded"] = pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())
                    yield pa.RecordBatch.from_pydict(out)
        finally:
            bpe.forget()
            give_back_memory()

    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("doc", key)
