"""Count automata and collocations against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.collocations import collocations
from fleetlens.llm.count_automaton import CountAutomaton, union

CAPITALS = {capital: capital + 32 for capital in range(65, 91)}
PHRASES = st.dictionaries(st.lists(st.sampled_from("abc"), min_size=1, max_size=4).map(tuple), st.integers(1, 9), max_size=30)


@settings(max_examples=100, deadline=None)
@given(PHRASES, PHRASES)
def test_automata_hold_unite_and_compose(one, two):
    a, b = (CountAutomaton(sorted(counts.items())) for counts in (one, two))
    assert list(CountAutomaton.from_bytes(a.to_bytes())) == sorted(one.items())
    total = Counter(one) + Counter(two)
    assert list(union([a, b])) == sorted(total.items())
    assert list(union([a, b], 8)) == sorted((p, n) for p, n in total.items() if n >= 8)
    assert dict(a.compose(b)) == {p: n for p, n in one.items() if p in two}


def test_equal_endings_share_states():
    many = CountAutomaton(sorted(((first, "of", "the"), k) for k, first in enumerate("abcdefgh")))
    assert len(many.arcs) == 4


def expected(docs, least, top):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        n[lang] += 0
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i: i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i: i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * known[p[i: i + k]]}
        rows = []
        for p, a in known.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = np.random.default_rng(1)
    words = ["new", "York", "the", "of", "é", "Éa", "x-y", "house.", "well,", "no\n", "tab\tbed", "Ω", "a"]
    weights = np.arange(len(words), 0, -1.0) ** 2
    docs = [(" ".join(rng.choice(words, rng.integers(0, 60), p=weights / weights.sum())), lang)
            for lang in ("en", "de", None, "und") for _ in range(60)]
    docs += [(None, "en"), ("", None), ("New York is New York" * 3, "fr"), ("word " * 5000, "es")] + [("same row", "en")] * 40
    table = spark.createDataFrame(docs, "text string, lang string")
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(table, top=top).collect())) == expected(docs, 30, top)


def test_empty_table_and_clashing_columns(spark):
    schema = "text string, lang string, words string, n long, range long, hash long, phrase int, rank int"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    rows = [("good morning", "en", "w", 1, 2, 3, 4, 5)] * 30
    assert [r.phrase for r in collocations(spark.createDataFrame(rows, schema)).collect()] == ["good morning"]
