"""Phrase mining, fingerprint groups and hard negatives against plain versions of their rules, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cinelake.llm import collocations, hard_negatives, simhash
from cinelake.llm.tables import prepare

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    prepare(spark)


def table(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 5 < 4 else "de", i) for i, t in enumerate(texts)]
    # columns named like those of the operator must not disturb it
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, k long").withColumn("words", F.lit("x")).repartition(4)


def plain_collocations(rows, least, top):
    f, n, out = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            w = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(w)
            for size in range(1, 5):
                f[lang or "und"].update(zip(*(w[i:] for i in range(size))))
    for lang, c in f.items():
        often = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        around = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        ranked = []
        for p, a in often.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("hot_share", [collocations.HOT_SHARE, 20])
def test_phrases_match_a_plain_count(spark, monkeypatch, hot_share):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    rnd = random.Random(1)
    words = ["of", "the", "The", "sun", "École", "rises", "\x1f", "a b", "x" * 3000]
    texts = [None, "", " \t ", ".,;", "one", "of the sun", "of the sun", "of the " * 4000]
    texts += ["".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rnd.randint(1, 80))) for _ in range(120)]
    docs = table(spark, texts)
    got = {tuple(r) for r in collocations.collocations(docs, least=5, top=40).collect()}
    assert got == plain_collocations([(r.text, r.lang) for r in docs.collect()], 5, 40)


def test_no_phrases_in_an_empty_table(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert collocations.collocations(empty).collect() == []
    assert simhash.near_copies(empty).collect() == []


def plain_fingerprint(text, words):
    w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    runs = [" ".join(w[i : i + words]) for i in range(len(w) - words + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(keys, linked):
    group = {k: k for k in keys}
    for a in sorted(keys):
        for b in sorted(keys):
            if a < b and linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_fingerprint_groups_match_all_pairs(spark):
    rnd = random.Random(2)
    texts = [None, "", "\n", "One", "one", "two words", "É x y É", "y" * 100_000]
    for _ in range(25):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            base[rnd.randrange(len(base))] = "new"
            texts.append("  ".join(base).upper())
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    want = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_copies(table(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len({*want.values()}) < len(texts) - 20


@pytest.mark.parametrize("radius", [2, 4])
def test_fingerprints_within_the_radius_are_connected(spark, radius):
    rnd = random.Random(3)
    prints = [0, 2**64 - 1]
    for _ in range(60):
        value = rnd.choice(prints) if rnd.random() < 0.7 else rnd.getrandbits(64)
        for _ in range(rnd.randint(0, 5)):
            value ^= 1 << rnd.randrange(64)
        prints.append(value)
    signed = {p: int(np.uint64(p).astype(np.int64)) for p in prints}
    pairs = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(s,) for s in signed.values()], "fp long"), radius).collect()}
    want = plain_groups([*signed.values()], lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
    assert plain_groups([*signed.values()], lambda a, b: (a, b) in pairs) == want
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.range(1).withColumnRenamed("id", "fp"), 3)


def plain_negatives(rows, anchors):
    rows = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scored = sorted({(-sum(a * b for a, b in zip(v, w)), j, m == label) for j, m, w in rows if j != i})
        for s, j, _ in [r for r in scored if r[2]][:5]:
            found = [r for r in scored if not r[2] and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out |= {(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_rows", [40, hard_negatives.BLOCK_ROWS])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "FAN_OUT", 3)
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(4, 6))
    rows = [(i, int(i % 4), (centres[i % 3] + 0.4 * rnd.normal(size=6)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, [1.0, 0.5, 0.0, 0.0, 0.0, 0.25]) for i in range(60)]  # one common vector
    rows += [(400, None, [1.0]), (401, 1, None), (402, 1, [float("nan")] * 6), (403, 1, [None, 1.0]), (404, 2, []), (405, 3, [1.0, 1.0]), (406, 0, [3e9] * 6), (None, 1, [1.0])]
    rows += rows[:3]
    data = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit(1)).repartition(3)
    got = [tuple(r) for r in hard_negatives.hard_negatives(data, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain_negatives(rows, set(range(0, 500, 10)))
    assert hard_negatives.hard_negatives(data.where("vec_id < 0"), F.lit(True)).collect() == []


def test_scores_beyond_a_long_are_the_nearest_one():
    found = hard_negatives.long_products(np.array([[1e12, 1.0], [3e12, 0.0], [-3e12, 0.0]]), np.array([4e6, 3.0]))
    assert found.tolist() == [4 * 10**18 + 3, hard_negatives.LONG.max, hard_negatives.LONG.min]


def test_packed_suffixes_share_one_copy_of_each_word():
    found = [collocations.suffixes(pa.array([text]), pa.array([lang])) for text, lang in [("The cat\tsat. The CAT sat", "en"), ("le cat, the ünit", "fr")]]
    rows = collocations.unpack([pa.scalar(collocations.pack(f), pa.binary()) for f in found])
    names = rows.names.to_pylist()
    got = {(rows.langs[t].as_py(), " ".join(names[i] for i in ids if i >= 0)): k for t, ids, k in zip(rows.lang.tolist(), rows.ids.T.tolist(), rows.k.tolist())}
    assert sorted(names) == ["cat", "le", "sat", "the", "ünit"]
    assert got == {("en", "the cat sat"): 2, ("en", "cat sat"): 2, ("en", "sat"): 2, ("fr", "le cat"): 1, ("fr", "cat"): 1, ("fr", "the ünit"): 1, ("fr", "ünit"): 1}
