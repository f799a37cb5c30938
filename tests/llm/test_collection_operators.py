"""Operators that compare documents or pages with each other, against plain Python versions."""

import os
import re
from itertools import combinations

import corpus_pipeline
import numpy as np
import pytest

from fleetlens.llm import decontaminate, mixing, near_dups, url_filter


def _shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    sets = {k: _shingles(t) for k, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {k: find(k) for k in texts}, sets


def test_near_duplicates_match_all_pairs(spark):
    # Invented texts: one original, copies with one to six changed words, and odd rows.
    base = [f"w{k}" for k in range(60)]
    texts = {0: None, 1: "", 2: "One two", 3: "ONE  two", 4: "one two three four five", 5: " ".join(base)}
    for k in range(6, 40):
        words = list(base)
        for j in range(k % 7):
            words[(k * 11 + j * 9) % 60] = f"x{k}{j}"
        texts[k] = " ".join(words).upper() if k % 2 else " ".join(words)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, component_id string")
    expected, sets = _groups(texts)
    result = {r.doc_id: r for r in near_dups.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in result.items()} == expected
    assert all(r.n_shingles == len(sets[k]) and r.kept == (expected[k] == k) for k, r in result.items())
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


def test_links_left_beside_a_large_group(spark):
    # Invented documents that share one bucket: a large group, and two that are near each other only.
    sets = {k: [*range(100, 120), k] for k in range(40)} | {k: [*range(100, 108), k] for k in (50, 51)}
    members = spark.createDataFrame([(k, 1, len(s), 42) for k, s in sets.items()], "doc long, bucket long, n_shingles long, count long")
    roots = spark.createDataFrame([(k, 0) for k in range(40)], "node long, root long")
    held = spark.createDataFrame([(k, np.array(s, np.uint64).tobytes()) for k, s in sets.items()], "doc long, set binary")
    links = near_dups.links_left(members, roots, held).collect()
    assert {frozenset(link) for link in links} == {frozenset((50, 51))}


def test_documents_that_share_only_a_passage_are_not_compared(spark):
    # Invented documents with one passage in common and a fifth of their own text; only 7 and 8 are near each other.
    sets = {k: [*range(100, 180), *range(1000 * k + 1000, 1000 * k + 1020)] for k in range(60)}
    sets[8] = [*sets[7][:-1], 5]
    members = spark.createDataFrame([(k, 1, len(s), 60) for k, s in sets.items()], "doc long, bucket long, n_shingles long, count long")
    roots = spark.createDataFrame([], "node long, root long")
    held = spark.createDataFrame([(k, np.array(s, np.uint64).tobytes()) for k, s in sets.items()], "doc long, set binary")
    assert [tuple(pair) for pair in near_dups.pairs_left(members, roots, held).collect()] == [(7, 8)]
    assert [tuple(link) for link in near_dups.links_left(members, roots, held).collect()] == [(7, 8)]


def test_connected_follows_long_chains(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, 200), (200, 150), (7, 7)]
    roots = dict(near_dups.connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert roots == {**dict.fromkeys(range(51), 0), 100: 100, 150: 100, 200: 100}


def test_common_words_is_the_longest_common_subsequence():
    def slow(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]] and _next(row, x, b)
        return row[-1]

    def _next(row, x, b):
        out = [0]
        for k, y in enumerate(b):
            out.append(row[k] + 1 if x == y else max(row[k + 1], out[-1]))
        return out

    for a, b in [("abcbdab", "bdcaba"), ("", "abc"), ("aaaa", "aa"), ("xyz", "abc"), ("abcabcabc", "acbacb")]:
        assert decontaminate.common_words(list(a), list(b)) == slow(a, b)


def test_leaks_are_found_verbatim_and_reworded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    item = items.where("length(text) > 200").orderBy("item_id").first()
    words = item.text.split()
    # One made-up text holds the item with every ninth word replaced, one is null.
    reworded = " ".join("changed" if k % 9 == 5 else w for k, w in enumerate(words))
    extra = spark.createDataFrame([(-1, f"Some words before it. {reworded} And some after it."), (-2, None)], docs.schema)
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs.union(extra), items).collect()}
    texts = {r.doc_id: f" {' '.join(r.text.split())} " for r in docs.collect()}
    held = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if f" {' '.join(r.text.split())} " in t}
    assert held <= found and (-1, item.item_id) in found
    assert len(found) <= len(held) + 3
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_rates_meet_the_targets(spark):
    # Invented texts of three kinds, a labelled part of which teaches the domains.
    kinds = {"a": "apple tree", "b": "river boat", "c": "stone wall"}
    rows = [(k, f"{kinds[kind]} number{k % 9} again", kind if k % 2 else None)
            for k, kind in enumerate("aaaaaabbbc" * 40)] + [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    model = mixing.learn_domains(docs, docs["kind"], list(kinds))
    weights = {"a": 0.3, "b": 0.3, "c": 0.4}
    rated = mixing.mixing_rates(docs, model, weights).collect()
    assert len(rated) == len(rows) and min(r.rate for r in rated) >= 0
    drawn = {k: sum(r.tokens * r.rate * r[f"p_{k}"] for r in rated) for k in kinds}
    for kind, weight in weights.items():
        assert drawn[kind] / sum(drawn.values()) == pytest.approx(weight, abs=0.01)


def test_longest_rule_decides(spark):
    urls = [None, "no address", "http://a.EXAMPLE.com/en/1", "https://www.example.com/en/?q=://x", "http://x.net/es/",
            "http://x.net/de/", "http://com", "ftp://b.com/x#y", "http://examplecom/en/", "http://c.org/en/"]
    pages = spark.createDataFrame([(k, u, None, "x") for k, u in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    result = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    assert [result[k].rule for k in range(len(urls))] == [
        None, None, "example.com/en/", "www.example.com/en/", "net/es/", None, None, "com/", None, None]
    assert [result[k].verdict for k in (2, 3, 4, 5, 7, 9)] == ["block", "allow", "block", "block", "allow", "allow"]
    assert (result[2].host, result[2].path, result[0].host, result[1].path) == ("a.example.com", "/en/1", "", "")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    links = spark.createDataFrame([("good", "x", 1.0), ("y", "bad", 1.0)], "source string, target string, weight double")
    seeds = spark.createDataFrame([("good", 1.0, 0.0), ("bad", 0.0, 1.0)], "host string, trust double, distrust double")
    scores = {r.host: r for r in url_filter.spread(links, seeds, rounds=4).collect()}
    assert scores["x"].trust > scores["x"].distrust == 0
    assert scores["y"].distrust > scores["y"].trust == 0


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
