"""Toxicity by a classifier chain: one linear model per category, each of which sees the earlier ones' probabilities.

While a later model learns, the earlier categories' probabilities come from models that did not see the row
(out-of-fold predictions), so it meets them as noisy as they will be on new texts. A probability enters a later model
as one of ten steps, next to the text's own signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.word_odds import MAX_ROWS, WordOdds, bounded_sample, learn_odds, text_signals

FOLDS = 3


def _step(category: str) -> F.Column:
    return F.concat(F.lit(f"#{category}:"), F.floor(F.col(f"p_{category}") * 9.999).cast("string"))


def _predict(rows: DataFrame, model: WordOdds, category: str) -> DataFrame:
    """Add the category's probability and extend the signals with its step."""
    rows = model.with_posteriors(rows, F.col("signals"), prefix="_").withColumnRenamed("_yes", f"p_{category}").drop("_no")
    return rows.withColumn("signals", F.concat("signals", F.array(_step(category))))


def learn_chain(labelled: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = MAX_ROWS) -> list[tuple[str, WordOdds]]:
    """Fit a chain on about `max_rows` labelled rows, chosen by a hash of their id.

    `categories` are 0/1 columns in the order of the chain; rows with a null among them are left out. Without usable
    rows every text gets the same probability.
    """
    rows = bounded_sample(labelled.dropna(subset=categories), id_col, max_rows).select(
        text_signals(F.col(text_col)).alias("signals"), F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(FOLDS)).alias("fold"),
        *(F.when(F.col(c) == 1, "yes").otherwise("no").alias(f"is_{c}") for c in categories)).checkpoint()
    chain = []
    for place, category in enumerate(categories):
        chain.append((category, learn_odds(rows, ["no", "yes"], f"is_{category}")))
        if place + 1 < len(categories):
            folds = [_predict(rows.where(F.col("fold") == k), learn_odds(
                rows.where(F.col("fold") != k), ["no", "yes"], f"is_{category}"), category) for k in range(FOLDS)]
            rows = folds[0]
            for fold in folds[1:]:
                rows = rows.unionByName(fold)
            rows = rows.checkpoint()
    return chain


def score_chain(docs: DataFrame, chain: list[tuple[str, WordOdds]], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: its id and `p_<category>` for every category of the chain.

    A null or empty text has no words and is judged by that. Repeated rows give repeated results; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col), text_signals(F.col(text_col)).alias("signals"))
    for category, model in chain:
        rows = _predict(rows, model, category)
    return rows.select(id_col, *(f"p_{category}" for category, _ in chain))
