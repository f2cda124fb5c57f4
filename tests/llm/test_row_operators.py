"""Operators that treat each row by itself or group equal ones, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattframe.llm import bpe, decontamination, exact_dedup, language_id, queries, secret_scan, sharding, url_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(3)
    pool = "aAbBsStT'’ \t\n\x1c\x85\xa0\u3000eéÉ\u0301ßΣσςİǅ12²½,.!?-<|>endoftext\u200b👍🏽中文字हिन्दी한글"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "<|endoftext|>a<|startoftext|>", "x" * 5000, "ΑΣ ΟΔΟΣ", "word " * 3000]
    docs = spark.createDataFrame([(i, t, "own ids") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    rows = bpe.encode_documents(docs, TOKENIZER, decode=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = want.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == want.decode(ids, skip_special_tokens=False)


def test_urls_get_the_longest_rule_of_their_host_and_path(spark):
    urls = {
        "https://a.example.org/es/1": ("example.org/es/", "block"), "http://EXAMPLE.org/en/12?x=/es/": ("example.org/en/1", "block"),
        "http://x.org": (None, "allow"), "http://x.org/": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"),
        "http://b.com/de/#a": ("com/de/", "block"), "http://b.com/DE/": (None, "allow"), "http://b.com:80/de/": (None, "allow"),
        "b.com/de/": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "x://y://z.com/fr/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)] * 2, "page_id int, url string, rule string")
    rows = url_rules.judge_urls(pages, queries.URL_RULES, "allow").collect()
    assert len(rows) == 2 * len(urls)
    assert {list(urls)[r["page_id"]]: (r["rule"], r["verdict"]) for r in rows} == urls
    only = [url_rules.UrlRule("digits", "block", r".*\d{3}", ())]  # a rule without a literal runs on every URL
    assert url_rules.judge_urls(pages.limit(0), only, "allow").collect() == []


def test_equal_texts_keep_their_first_row_also_when_digests_collide(spark):
    texts = ["a  b", "a\tb", "a b", "A b", None, "", " ", "\n", "c"] * 3 + ["long " * 9000]
    docs = spark.createDataFrame([(50 - i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(4)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(50 - i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        rows = exact_dedup.find_copies(docs, digest=digest, files_per_batch=1).collect()
        assert len(rows) == len(texts)
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == want
    assert exact_dedup.find_copies(docs.limit(0)).collect() == []


def test_shards_are_equal_gapless_and_versioned(spark, scratch):
    rng = random.Random(1)
    texts = [None, "", "é"] + ["x" * rng.randrange(400) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sharding.shard_by_bytes(docs, 7, map_path=f"{scratch}/map").collect()
    sizes, places = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(rows) == len(texts) and len(sizes) == 7
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    first, last = (sharding.load_map(spark, f"{scratch}/map", v).count() for v in (0, None))
    assert first == last == sharding.SLOTS


def test_benchmark_items_are_found_by_exact_containment(spark):
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: prose(n) for i, n in enumerate([3, 5, 9, 12, 30, 60, 200])} | {7: None, 8: []}
    docs = {100: None, 101: []}
    for i, item in items.items():
        for k in range(8):
            own = list(item or [])
            for _ in range(k // 2):
                if own:
                    own[rng.randrange(len(own))] = "changed"
            docs[10 * i + k] = prose(rng.randrange(200)) + own + prose(rng.randrange(200))
    runs = lambda w, most: {tuple(w[i : i + min(5, most)]) for i in range(len(w) - min(5, most) + 1)} if w else set()
    want = {(d, i) for d, w in docs.items() for i, item in items.items() if item and len(runs(w, len(item)) & runs(item, len(item))) >= 0.8 * len(runs(item, len(item))) - 1e-9}
    table = lambda rows, names: spark.createDataFrame([(k, None if w is None else ", ".join(w).upper()) for k, w in rows.items()], names)
    rows = decontamination.find_contained(table(docs, "doc_id int, text string"), table(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want and len(rows) == len(want) > 20


def test_short_benchmark_items_and_scripts_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "Boiling point?"), (2, "水的沸点是多少度"), (3, "น้ำเดือดที่กี่องศา"), (4, "?!")], "item_id int, text string")
    docs = [(1, "the boiling point of water"), (2, "boiling"), (3, "point boiling"), (4, "问：水的沸点是多少度？答：一百"), (5, "水的颜色是多少"), (6, "ถาม น้ำเดือดที่กี่องศา ตอบ")]
    rows = decontamination.find_contained(spark.createDataFrame(docs, "doc_id int, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in rows) == [(1, 1, 1.0), (4, 2, 1.0), (6, 3, 1.0)]


def spans_by_hand(text):
    """The plain patterns, applied by Python's own matcher."""
    found = []
    assign = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [s for *_, s in sorted(found)]


def test_secret_spans_equal_a_plain_scan(spark):
    # all of these credentials are made up for this test
    bits = ["password=", "Token: ", "api_key='", "secret", " = ", "abcdefabcdef0123", "AKIA", "ABCDEFGH12345678", "é👍 ", "\n", "x" * 12, "'", ":", "0a" * 9, "Zz9" * 9]
    rng = random.Random(4)
    texts = [None, "", "token=secret: abcdefghijklmnop"] + ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None if i % 5 == 0 else f"o{i % 5}") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    found = defaultdict(list)
    for r in secret_scan.scan_secrets(docs).collect():
        if r["kind"] != "opaque":
            found[r["doc_id"]].append((r["start"], r["kind_order"], f"{r['kind']}:{r['start']}:{r['end']}"))
        assert r["live"] == (r["owners"] < 2)
    assert {i: [s for *_, s in sorted(f)] for i, f in found.items()} == {i: s for i, t in enumerate(texts) if (s := spans_by_hand(t))}


def test_copies_of_a_text_hide_no_leak_and_wide_use_by_one_owner_marks_an_example(spark):
    # both keys are made up for this test
    leaked, example = "Zq7" * 9, "Kd4" * 9
    rows = [(1, f"key {leaked}", "a"), (2, f"key {leaked}", "b"), (3, f"key {leaked}", "c")] + [(10 + i, f"page {i}: {example}", "a") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = secret_scan.scan_secrets(docs, few_repositories=5).collect()
    assert sorted((r["doc_id"], r["kind"], r["repositories"], r["owners"], r["live"]) for r in found) == [(i, "opaque", 1, 1, True) for i in (1, 2, 3)]
    assert len(secret_scan.scan_secrets(docs, few_repositories=6).collect()) == 8


def test_base64_secrets_are_found_whole_but_not_urls_and_paths(spark):
    # all of these credentials are made up for this test
    keys = ["q7Rt/Lw2+Xz9Kd4/mN8vB3/cH6jP1+sF5gT0/yU2e", "aB3dE6gH9jK2mN5pQ8sT1vW4/yZ7bC0+eF", "x" * 70 + "A1" * 3]
    texts = [f"aws_secret_access_key = {keys[0]}\n", f"key: {keys[1]}== end", f"see {keys[2]}."]
    others = ["https://example.com/Watch/x7Rt2Lw9/Kd4mN8vB3c/Index", "in src/main/java/MyProject/ClassName2 and", "/home/User/Documents/Reports/2024/Summary"]
    # a long path hides what stands in it but not what follows its query
    far = "https://é👍.example.com/" + "some/Path/" * 100
    keys += ["pL4/sW9+Qe2Nx7/uJ5hB3/vC8kT1+rM6aZ0/yD2f", "tY5/bV8+Gq3Hm1/wK6nR4/xS9jF2+pC7dL0/zU3g", "kN2/rX7+Ws5Bt9/eM3vQ8/yH1cJ6+fP4gD0/uZ7a"]
    texts.append(f"{far}?key={keys[3]} and http://x/y {keys[4]}")
    others.append(far + keys[5])
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts + others)], "doc_id int, text string, source string")
    found = {(r["doc_id"], r["kind"], (texts + others)[r["doc_id"]][r["start"] : r["end"]]) for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {(0, "opaque", keys[0]), (1, "opaque", keys[1] + "=="), (2, "opaque", keys[2]), (3, "opaque", keys[3]), (3, "opaque", keys[4])}


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    truth = duckdb.sql(f"SELECT doc_id, lang FROM '{folder}/documents.parquet' WHERE lang IS NOT NULL").fetchall()
    out = [(rows[i]["lang_pred"], lang) for i, lang in truth if rows[i]["held_out"]]
    assert len(out) > 100 and sum(a == b for a, b in out) >= 0.97 * len(out)
    assert sum(r["rejected"] for r in rows.values()) <= 0.005 * len(rows)


def test_languages_without_letters_or_training_rows(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "de"), (4, "word", None)], "doc_id int, text string, lang string")
    model = language_id.train(docs)
    rows = docs.select("doc_id", language_id.detected(F.col("text"), model).alias("d")).select("doc_id", "d.*").collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in rows] == [("und", 0.0, True)] * 3 + [("und", 0.0, False)]


def test_texts_in_unlearned_languages_and_scripts_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.train(docs.where("lang <> 'de'"))
    dutch = "De raad heeft gisteren besloten dat de nieuwe brug over de rivier pas volgend jaar wordt geopend, omdat het werk langer duurt dan gepland. "
    russian = "Городской совет вчера решил, что новый мост через реку откроют только в следующем году, потому что работы длятся дольше. "
    chinese = "市议会昨天决定，由于桥墩工程比计划时间更长，新桥要到明年才能通车。"
    unlearned = [dutch * 10, russian, russian * 10, chinese, chinese * 10]
    assert model.predict(pd.Series(unlearned))["rejected"].all()
    rejected = docs.where("n_chars > 300").select("lang", language_id.detected(F.col("text"), model)["rejected"].alias("rejected"))
    share = {r["german"]: r["share"] for r in rejected.groupBy((F.col("lang") == "de").alias("german")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share[True] > 0.8 and share[False] < 0.01


def test_every_labelled_language_is_learned(spark):
    """Made-up languages, each with syllables of its own; the last of them by name or number of texts count like the first."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {f"l{i:03}": ["".join(rng.choices(letters, k=4)) for _ in range(12)] for i in range(320)}
    text = lambda lang: " ".join(rng.choices(syllables[lang], k=40))
    docs = spark.createDataFrame([(40 * i + j, text(lang), lang) for i, lang in enumerate(syllables) for j in range(8)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    assert set(model.languages) == set(syllables)
    found = model.predict(pd.Series([text(lang) for lang in syllables]))
    assert (found["lang_pred"] == list(syllables)).mean() > 0.95
