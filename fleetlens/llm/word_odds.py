"""A linear text classifier that is learned and applied with built-in Spark functions alone.

A text is the set of its lower-cased words plus a few marks for its size and its shares of symbols and capitals
(`#symbols:3`). Learning counts in how many labelled texts of each class a signal occurs. The largest class is the background; signals
that are at least `MIN_LIFT` times as frequent in another class as in the rest speak for that class, and a text without
them speaks against it (Bernoulli naive Bayes).
The model is a small table of weights, so scoring needs no join: a text's signals are intersected with the model's.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 20_000
MIN_TEXTS = 5
MIN_LIFT = 4.0
MAX_SIGNALS = 100


def text_signals(text: F.Column) -> F.Column:
    """The distinct words and marks of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)

    def mark(name: str, dropped: str) -> F.Column:
        share = (size - F.length(F.translate(text, dropped, ""))) / F.greatest(size, F.lit(1))
        return F.concat(F.lit(f"#{name}:"), F.least(F.floor(share * 25), F.lit(9)).cast("string"))

    marks = F.array(mark("symbols", "*#$%&|!<>{}~^"), mark("capitals", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                    F.concat(F.lit("#size:"), F.floor(F.log2(size + 1) / 2).cast("string")))
    return F.concat(F.split(F.lower(text), r"[^\p{L}]+"), marks)


def _adding(weights: F.Column) -> Callable[[F.Column, F.Column], F.Column]:
    return lambda total, signal: total + weights[signal]


@dataclass(frozen=True)
class WordOdds:
    """Classes in order, each one's base score, and per signal its weight for each class."""

    classes: tuple[str, ...]
    base: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]

    def with_posteriors(self, rows: DataFrame, signals: F.Column, prefix: str = "p_") -> DataFrame:
        """Add one probability column per class, named by `prefix` and the class; they add up to one."""
        known = F.array(*map(F.lit, self.weights)) if self.weights else F.array().cast("array<string>")
        rows = rows.withColumn("_found", F.array_intersect(signals, known))
        scores = []
        for k, base in enumerate(self.base):
            score = F.lit(base)
            if self.weights:
                score = F.aggregate("_found", score, _adding(F.create_map(
                    *(F.lit(x) for signal, w in self.weights.items() for x in (signal, w[k])))))
            scores.append(score.alias(f"_score_{k}"))
        rows = rows.select("*", *scores)
        names = [f"_score_{k}" for k in range(len(self.classes))]
        top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
        total = sum((F.exp(F.col(n) - top) for n in names), F.lit(0.0))
        return rows.select("*", *(
            (F.exp(F.col(n) - top) / total).alias(f"{prefix}{c}") for n, c in zip(names, self.classes))).drop(
            "_found", *names)


def bounded_sample(rows: DataFrame, id_col: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """About `max_rows` rows, chosen by a hash of their id; all rows if there are fewer."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))


def learn_odds(rows: DataFrame, classes: list[str], class_col: str = "class", signals_col: str = "signals") -> WordOdds:
    """Fit on rows with a class and an array of signals. A class without rows gets a vanishing probability."""
    sizes = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect()}
    sizes = [sizes.get(c, 0) for c in classes]
    total = sum(sizes)
    rate = {c: (F.coalesce(F.col(c), F.lit(0)) + 0.5) / (n + 1) for c, n in zip(classes, sizes)}
    counted = rows.select(class_col, F.explode(F.array_distinct(signals_col)).alias("signal")).groupBy("signal").pivot(
        class_col, classes).count().where(sum((F.coalesce(F.col(c), F.lit(0)) for c in classes), F.lit(0)) >= MIN_TEXTS).checkpoint()
    chosen = {}
    background = classes[sizes.index(max(sizes))]
    for c, n in zip(classes, sizes):
        if c == background:
            continue
        others = (sum((F.coalesce(F.col(o), F.lit(0)) for o in classes if o != c), F.lit(0)) + 0.5) / (total - n + 1)
        spread = (rate[c] - others) / F.sqrt((rate[c] + others) * (1.0 / max(n, 1) + 1.0 / max(total - n, 1)))
        for r in counted.where((rate[c] >= MIN_LIFT * others) & (spread >= 3)).orderBy(F.desc(spread), "signal").limit(
                MAX_SIGNALS).collect():
            chosen[r["signal"]] = [((r[o] or 0) + 0.5) / (m + 1) for o, m in zip(classes, sizes)]
    base = tuple(math.log((n + 0.01) / (total + 0.01 * len(classes))) + sum(math.log(1 - p[k]) for p in chosen.values())
                 for k, n in enumerate(sizes))
    return WordOdds(tuple(classes), base, {
        signal: tuple(math.log(p / (1 - p)) for p in rates) for signal, rates in sorted(chosen.items())})
