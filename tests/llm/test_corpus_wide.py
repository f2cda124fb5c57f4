"""Operators that compare documents with each other, against brute force on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from wattframe.llm import lm_scoring, near_duplicates, repeated_passages

SPACE = re.compile(r"[\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return [w for w in SPACE.split((text or "").translate(FOLD)) if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, periodic text, short, empty and null ones."""
    rng = random.Random(5)
    vocabulary = ["Ab", "çé", "den", "kö", "zug", "the", "of", "x" * 30, "日本", "Q."]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice("abcdefgh") for _ in range(n))
    shared, base = prose(40), prose(120)
    out = [None, "", " \n", "one", "One", "one two", "a" * 500, "ab" * 300, "a" * 230, shared, base, base]
    for i in range(60):
        near = base.split(" ")
        for _ in range(i % 7):
            near[rng.randrange(len(near))] = prose(1)
        out += [" ".join(near), prose(rng.randrange(1, 90)) + " " + shared + "\t" + prose(rng.randrange(1, 90)), prose(rng.randrange(1, 60))]
    rng.shuffle(out)
    return {3 * i + 1: text for i, text in enumerate(out)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "own block", "own size") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, block string, n_shingles string").repartition(3)


def repeats_by_hand(texts, length=100):
    """All strings of ``length`` bytes in order of document and place; every later one's bytes go."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            string = data[s : s + length]
            if string in seen:
                gone[s : s + length] = [True] * length
            seen.add(string)
        out[i] = bytes(b for b, g in zip(data, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 23, 3000])
def test_repeated_passages_equal_brute_force(documents, texts, block_bytes):
    rows = repeated_passages.remove_repeats(documents, block_bytes=block_bytes).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in rows}
    assert len(rows) == len(texts)
    assert got == repeats_by_hand(texts)


def components_by_hand(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        own = words(text)
        sets[i] = {tuple(own[k : k + n]) for k in range(max(1, len(own) - n + 1))} if own else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 1_000_000), (3, 90, 700), (5, 80, 1_000_000), (2, 60, 2500)])
def test_near_duplicates_equal_brute_force(documents, texts, n, percent, block):
    rows = near_duplicates.link_near_duplicates(documents, n=n, percent=percent, block=block).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == components_by_hand(texts, n, percent)


def automaton_score(own, single, arcs, visits, normal, order, mass):
    """Read one text's tokens with states, arcs and failure arcs in dictionaries."""
    state, total = ("start",), 0.0
    for word in own:
        chain = [state[i:] for i in range(len(state))]  # the state and those that its failure arcs lead to
        weight = (single[word] + 0.5) / normal
        for at in reversed(chain):
            if arcs[at, word]:
                weight = (arcs[at, word] + mass * weight) / (visits[at] + mass)
            else:
                weight *= mass / (visits[at] + mass)
        total += math.log10(weight)
        state = (*state, word)[-(order - 1) :]
    return total


@pytest.mark.parametrize(("block_bytes", "order"), [(1 << 23, 3), (3000, 3), (3000, 2), (1 << 23, 4)])
def test_language_model_equals_an_automaton_by_hand(documents, texts, block_bytes, order):
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    train = [own for i, own in tokens.items() if i % 4]
    single, arcs, visits = Counter(w for own in train for w in own), Counter(), Counter()
    for own in train:
        line = ["start", *own]
        for i in range(1, len(line)):
            for n in range(1, min(order - 1, i) + 1):
                arcs[tuple(line[i - n : i]), line[i]] += 1
                visits[tuple(line[i - n : i])] += 1
    total, normal = single.total(), single.total() + 0.5 * (len(single) + 1)
    rows = lm_scoring.score_texts(documents, documents["doc_id"] % 4 != 0, order=order, mass=7.0, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((single[w] + 0.5) / normal) for w in own))
        assert r["score"] == pytest.approx(automaton_score(own, single, arcs, visits, normal, order, 7.0))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages.remove_repeats(none).collect() == []
    assert near_duplicates.link_near_duplicates(none).collect() == []
    assert lm_scoring.score_texts(none, none["doc_id"] > 0).collect() == []
