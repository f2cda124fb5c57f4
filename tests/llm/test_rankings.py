"""Searches for the best rows, against brute force on small made-up tables with ties, repeated rows and unusable ones."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wattframe.llm import hard_negatives, lexical_search, vector_search
from wattframe.llm.lexical_search import words

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, score string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_vectors(seed):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5]) + rng.choice([0.0, rng.gauss(0, 0.1)]) for _ in range(5)], rng.randrange(4)) for i in range(150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(20)]  # copies of one vector
    rows += [
        (300, None, 1), (310, [0.5, None, 0.5, 0.5, 0.5], 1), (320, [float("nan")] * 5, 2), (330, [float("inf"), 0.0, 0.0, 0.0, 0.0], 2),
        (340, [0.0] * 5, 2), (350, [0.5, 0.5], 3), (360, [], 3), (370, [0.5] * 5, None), (380, [300.0, -300.0, 9000.0, 1.0, 1.0], 0), (None, [0.5] * 5, 1),
    ]
    return rows + [rows[7]]


def whole(vector, scale):
    usable = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    return [math.floor(scale * x) for x in vector] if usable else None


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("batch_bytes", [1 << 20, 200])
def test_top_k_equals_brute_force(spark, batch_bytes):
    rows = made_up_vectors(1)
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], VECTORS)
    got = vector_search.top_k(table.repartition(3), F.col("vec_id") % 10 == 0, k=7, batch_bytes=batch_bytes).collect()
    usable = [(r["vec_id"], whole(r["embedding"], 1024)) for r in table.collect()]
    usable = [r for r in usable if None not in r]
    want = []
    for q, query in dict(usable).items():
        if q % 10 == 0:
            scored = sorted((-product(query, v), i) for i, v in usable if i != q)[:7]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_gives_all_rows_when_there_are_few_and_none_for_an_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, None)], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") == 0, scale=1).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(table.limit(0), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("batch_bytes", [1 << 20, 200])
@pytest.mark.parametrize("percent", [80, 100])
def test_hard_negatives_equal_brute_force(spark, batch_bytes, percent):
    rows = made_up_vectors(2)
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], VECTORS)
    got = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 10 == 0, 4, 3, percent, batch_bytes=batch_bytes).collect()
    usable = [(r[0], whole(r[1], 256), r[2]) for r in map(tuple, table.collect())]
    usable = [r for r in usable if None not in r]
    want = []
    for q, query, label in {r[0]: r for r in usable}.values():
        if q % 10 == 0:
            scored = sorted((-product(query, v), i, own) for i, v, own in usable if i != q)
            for s, p, _ in [r for r in scored if r[2] == label][:4]:
                window = [(n, i) for n, i, own in scored if own != label and percent * -s <= 100 * -n <= 100 * -s][:3]
                want += [(q, p, rank, i, -s, -n) for rank, (n, i) in enumerate(window, 1)]
    assert len(want) > 30
    assert sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(table, F.col("vec_id") == 0).collect() == []


def ranking_by_hand(docs, items, k):
    counts = [(i, Counter(WORD.findall((text or "").translate(FOLD)))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    number, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 25 + (25 * sum(c.values()) * number) // length
            own = [w for w in WORD.findall((text or "").translate(FOLD)) if w in c]
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in own)
            scored += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
@pytest.mark.parametrize("k", [3, 1000])
def test_ranked_documents_equal_brute_force(spark, query_bytes, k):
    rng = random.Random(3)
    vocabulary = [f"{w}{i}" for w in ("Ab", "çÉ", "日本", "x", "7") for i in range(9)] + ["the"] * 30
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "_", "."]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(120)]
    docs += [(200 + i, docs[4][1]) for i in range(10)] + [(300, None), (301, ""), (302, " .,-"), (None, "the"), (303, "the " * 3000), docs[9]]
    items = [(i, text(rng.randrange(1, 25))) for i in range(30)] + [(50, docs[4][1]), (51, None), (52, ""), (53, "unheard of"), (54, "the"), (55, "the the THE çÉ1")]
    table = spark.createDataFrame([(*d, 1, "a") for d in docs], "doc_id bigint, text string, id int, words string").repartition(3)
    queries = spark.createDataFrame([*items, (None, "the"), items[2]], "item_id bigint, text string")
    got = lexical_search.rank_documents(table, queries, k, query_bytes=query_bytes).collect()
    assert sorted(map(tuple, got)) == ranking_by_hand(docs, items, k)


def test_long_texts_are_split_between_words():
    text = "Ünï-Cod3 " * 400_000
    pieces = list(words(text))
    assert len(pieces) > 1
    assert Counter(w for some in pieces for w in some) == Counter({"Ünï".encode(): 400_000, b"cod3": 400_000})


def test_ranking_without_documents_or_queries(spark):
    docs, items = (spark.createDataFrame([(1, "a")], f"{key} bigint, text string") for key in ("doc_id", "item_id"))
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
