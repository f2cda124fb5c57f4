"""Tell a text's language by the nearest of several centroids per language.

A text becomes the TF-IDF weights of its character n-grams, scaled to length
one.  Each language's training texts are clustered, since news, chat and
tables in one language differ; a text gets the language of the centroid with
the largest cosine.  A text much farther from its centroid than texts of that
language and of like length are is rejected as none of the languages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SIZE = 2048  # entries that the n-grams are hashed to
ORDERS = (1, 2, 3)
STEP = 1 << 20  # characters looked at together
TRAINING_ROWS = 3000  # for all languages together: 48 MB of vectors on the driver, with excerpts
LEAST_EACH = 10  # rows of every language, however many there are
MOST_LANGUAGES = 2000  # for which that is 320 MB
CLUSTERS = 4
LENGTHS = 48  # classes of length, by powers of two of n-grams
LIKE = 30  # texts of like length that a limit is taken from
ENOUGH = 5  # with fewer of them nothing is rejected
LOW = 0.01  # the quantile of their cosines that a limit is at most; half their median is the other bound


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the text's runs of 1 to 3 characters, in lower case."""
    counts = np.zeros(SIZE, np.int64)
    for start in range(0, len(text), STEP):
        codes = np.frombuffer(text[start : start + STEP + max(ORDERS) - 1].lower().encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for order in ORDERS:
            if len(codes) < order:
                break
            hashed = (hashed[: len(codes) - order + 1] + codes[order - 1 :] + np.uint32(1)) * np.uint32(2654435761)
            grams = hashed[:STEP] >> np.uint32(32 - SIZE.bit_length() + 1)
            counts += np.bincount(grams, minlength=SIZE)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (a row each) with their languages and the least cosine that each accepts at every class of length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, cosine and whether it is rejected; ``und``, 0 and true where there is no letter."""
        rows = []
        for text in texts:
            if not has_letter(text) or not len(self.languages):
                rows.append((UNKNOWN, 0.0, not has_letter(text)))
                continue
            counts = ngram_counts(text)
            cosines = self.centroids @ unit(np.log1p(counts) * self.idf)
            best = int(cosines.argmax())
            rows.append((str(self.languages[best]), float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best, length_class(counts)])))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=-1, dtype=np.float64), 1)).astype(int)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """The centroids of a spherical k-means from far-apart seeds."""
    seeds = [0]
    nearest = vectors @ vectors[0]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[seeds[-1]])
    centroids = vectors[seeds]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.array([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids[np.unique((vectors @ centroids.T).argmax(axis=1))]


def least_cosines(vectors: np.ndarray, excerpts: np.ndarray, lengths: np.ndarray, excerpt_lengths: np.ndarray) -> np.ndarray:
    """The least cosine that a language accepts at every class of length.

    Each half of its texts, and of their excerpts, is compared with centroids
    of the other half, as a new text would be.  A class looks at the longest
    texts that are not longer than its own: shorter ones have lower cosines, so
    where few are of like length the limit is too low rather than too high.
    """
    half = np.arange(len(vectors)) % 2 == 0
    cosines, sizes = [], []
    for fitted in (half, ~half):
        if fitted.any():
            centroids = cluster(vectors[fitted], CLUSTERS)
            cosines += [(v[~fitted] @ centroids.T).max(axis=1) for v in (vectors, excerpts)]
            sizes += [n[~fitted] for n in (lengths, excerpt_lengths)]
    order = np.argsort(-np.concatenate(sizes), kind="stable")
    cosine, size = np.concatenate(cosines)[order], np.concatenate(sizes)[order]
    like = [cosine[size <= c][:LIKE] for c in range(LENGTHS)]
    return np.array([min(np.quantile(x, LOW), np.median(x) / 2) if len(x) >= ENOUGH else 0 for x in like])


def excerpt(text: str) -> str:
    """The first 8 to 256 characters, since whole texts are seldom short."""
    return text[: 8 << zlib.crc32(text.encode("utf-8", "replace")) % 6]


def training_sample(docs: DataFrame, rows: int, key: str, text: str, lang: str) -> list:
    """N-gram counts, those of an excerpt, and language of some ``rows`` labelled documents, about as many of each language.

    There are more if that would be fewer than LEAST_EACH of a language.  Rows are chosen by a hash of their key, so the choice doesn't depend on how the table is stored.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().limit(MOST_LANGUAGES + 1).collect()}
    if not sizes:
        return []
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"documents are labelled with more than {MOST_LANGUAGES} languages")
    rows = max(rows, LEAST_EACH * len(sizes))
    each = rows / len(sizes)
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, each / n)])
    chosen = labelled.where(chance < share[F.col(lang)]).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter)]
            whole, part = ([ngram_counts(t).astype(np.int32).tobytes() for t in texts] for texts in (batch["text"], batch["text"].map(excerpt)))
            yield pd.DataFrame({"lang": batch["lang"], "counts": whole, "excerpt": part})

    return chosen.mapInPandas(count, "lang string, counts binary, excerpt binary").limit(2 * rows).collect()


def train(docs: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language from a sample of about ``rows`` labelled rows of ``docs``, which bounds what the driver holds.

    With many languages the sample grows to ten rows of each; more than 2,000 languages raise a ValueError.

    Rows without a language, text or letter are left out.  From no rows comes a
    model that calls everything ``und`` and rejects only texts without letters.
    """
    sample = sorted((r["lang"], bytes(r["counts"]), bytes(r["excerpt"])) for r in training_sample(docs, rows, key, text, lang))
    if not sample:
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE)), np.array([]), np.zeros((0, LENGTHS)))
    names = np.array([name for name, *_ in sample])
    counts, parts = (np.array([np.frombuffer(r[i], np.int32) for r in sample], np.float32) for i in (1, 2))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors, excerpts = (unit(np.log1p(c) * idf.astype(np.float32)) for c in (counts, parts))
    lengths, excerpt_lengths = length_class(counts), length_class(parts)
    centroids, languages, least = [], [], []
    for name in np.unique(names):
        own = names == name
        centroids.append(cluster(vectors[own], CLUSTERS))
        languages.append(np.repeat(name, len(centroids[-1])))
        least.append(np.tile(least_cosines(vectors[own], excerpts[own], lengths[own], excerpt_lengths[own]), (len(centroids[-1]), 1)))
    return LanguageModel(idf, np.concatenate(centroids), np.concatenate(languages), np.concatenate(least))


def detected(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score (cosine, 0 to 1) and rejected for every whole ``text``."""
    shared = model

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.predict(batch)

    return predict(text)
