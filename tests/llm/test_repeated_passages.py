"""Removal of repeated passages against a plain search over all windows."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np
from fleetlens.llm.repeated_passages import least_of_runs, remove_repeated_passages

SIZE = 6


def expected(docs: list[tuple], size: int = SIZE) -> list[tuple]:
    words = [re.findall(r"[^ \t-\r]+", text or "") for _, text in docs]
    windows = [[tuple(w[k: k + size]) for k in range(len(w) - size + 1)] for w in words]
    out = []
    for (doc, _), own, mine in zip(docs, words, windows):
        earlier = {w for (other, _), theirs in zip(docs, windows) if None not in (doc, other) and other < doc for w in theirs}
        gone = {k + j for k, w in enumerate(mine) if w in earlier for j in range(size)}
        out.append((doc, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out, key=str)


def found(spark, docs, size=SIZE):
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    return sorted(map(tuple, remove_repeated_passages(rows, size).select(
        "doc_id", "n_words", "n_removed", "text").collect()), key=str)


def test_passages_go_from_all_but_the_first_document(spark):
    shared = "one two three four five six seven eight"
    docs = [(3, f"start {shared} end"), (1, shared), (2, f"{shared}\n\tand {shared}"), (9, "one two three four five"),
            (4, None), (5, ""), (6, " \n "), (None, shared), (None, shared), (7, "é ü " * 9), (8, "é ü " * 7),
            (10, shared), (10, shared), (10, "ten words that stand nowhere else at all in here"), (0, "x " * 3000)]
    assert found(spark, docs) == expected(docs)
    assert (3, 10, 8, "start end") in found(spark, docs)


def test_removed_intervals_are_maximal(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (2, f"a {text} b c {text}")], "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeated_passages(docs, SIZE).collect()}
    assert spans == {1: [], 2: [(1, 21), (23, 43)]}


def test_random_texts_of_few_words(spark):
    rng = np.random.default_rng(3)
    docs = [(int(k) // 2, " ".join(rng.choice(list("ab"), rng.integers(0, 40)))) for k in range(120)]
    assert found(spark, docs) == expected(docs)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, doc long, place long, n long, hash long, tag long, spans string, removed int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    row = (1, "a b", 2, 3, 4, 5, 6, "x", 7)
    assert remove_repeated_passages(spark.createDataFrame([row], schema)).collect()[0].n_words == 2


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_least_of_runs(values, size):
    got = least_of_runs(np.array(values, np.uint64), size).tolist()
    assert got == [min(values[k: k + size]) for k in range(len(values) - size + 1)]
