"""Mix a collection to target weights by domain, when a document belongs to domains only with some probability.

A classifier that learned from a labelled table gives every document a posterior over the domains. Each document then
gets a nonnegative rate, the number of copies to draw on average, such that the expected tokens per domain match the
targets: a least-squares problem with one unknown per document, solved by projected gradient descent in Spark. The
gradient of a document depends on its posterior alone, so documents with equal posteriors (to a thousandth) share
their unknown; every step is one aggregation over those groups and sends one number per domain to the driver. Steps
go on until the targets are met or the error no longer falls; a gap that remains is logged.

Everything here uses built-in Spark functions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.word_odds import MAX_ROWS, WordOdds, bounded_sample, learn_odds, text_signals

TOLERANCE = 0.002
#: The error has stopped falling when so many steps lower it by less than a thousandth.
PATIENCE = 10
#: Steps in one expression; after so many the rates are written, as Spark plans long expressions slowly.
STEPS_AT_ONCE = 20

_LOG = logging.getLogger(__name__)


def learn_domains(labelled: DataFrame, domain: F.Column, domains: list[str], id_col: str = "doc_id",
                  text_col: str = "text", max_rows: int = MAX_ROWS) -> WordOdds:
    """Fit the classifier on about `max_rows` labelled rows; rows whose domain is null are left out."""
    rows = labelled.withColumn("class", domain).where(F.col("class").isNotNull())
    return learn_odds(bounded_sample(rows, id_col, max_rows).select(
        "class", text_signals(F.col(text_col)).alias("signals")).checkpoint(), domains)


def _after(rated: DataFrame, posteriors: list[str], steps: list[list[float]]) -> DataFrame:
    """Rows with their `rate` after more gradient steps, each followed by the projection to nonnegative rates."""
    rate = F.col("rate")
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((F.col(p) * g for p, g in zip(posteriors, step)), F.lit(0.0)))
    return rated.withColumn("rate", rate)


def fit_rates(groups: DataFrame, posteriors: list[str], weights: list[float]) -> tuple[list[list[float]], float]:
    """Gradient steps that bring `groups` (posteriors and `tokens`) from a rate of 1 to the target weights, and the gap.

    The gap is the largest difference from a target that remains, as a share of all tokens. The targets add up to the
    tokens there are. A domain without tokens cannot be reached and is left out.
    """
    held = [F.sum(F.col(p) * F.col("tokens")) for p in posteriors]
    have = [v or 0.0 for v in groups.agg(*(h.alias(f"h{k}") for k, h in enumerate(held))).first()]
    total = sum(have)
    if not total:
        return [], 0.0
    reachable = sum(w for w, h in zip(weights, have) if h > 0) or 1.0
    target = [total * w / reachable if h > 0 else 0.0 for w, h in zip(weights, have)]
    steps: list[list[float]] = []
    gaps: list[float] = []
    rated, done = groups.withColumn("rate", F.lit(1.0)), 0
    while True:
        if len(steps) - done == STEPS_AT_ONCE:
            rated, done = _after(rated, posteriors, steps[done:]).checkpoint(), len(steps)
        now = _after(rated, posteriors, steps[done:]).agg(
            *(F.sum(F.col(p) * F.col("tokens") * F.col("rate")).alias(p) for p in posteriors)).first()
        missed = [n - t for n, t in zip(now, target)]
        gaps.append(max(map(abs, missed)) / total)
        if gaps[-1] <= TOLERANCE:
            break
        if len(gaps) > PATIENCE and min(gaps[-PATIENCE:]) > 0.999 * min(gaps[:-PATIENCE]):
            _LOG.warning("the mix misses a target by %.2f%% of all tokens", 100 * gaps[-1])
            break
        steps.append([m / h if h > 0 else 0.0 for m, h in zip(missed, have)])
    return steps, gaps[-1]


def mixing_rates(docs: DataFrame, model: WordOdds, weights: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: its id, `tokens`, a posterior `p_<domain>` per domain, and its `rate`.

    Tokens are estimated as one per four bytes, rounded up; null and empty texts have none and still get a rate.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    posteriors = [f"p_{c}" for c in model.classes]
    scored = model.with_posteriors(docs.select(
        F.col(id_col), F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4).alias("tokens"),
        text_signals(F.col(text_col)).alias("signals")), F.col("signals")).select(
        id_col, "tokens", *(F.round(p, 3).alias(p) for p in posteriors)).checkpoint()
    groups = scored.groupBy(*posteriors).agg(F.sum("tokens").alias("tokens")).checkpoint()
    steps, _ = fit_rates(groups, posteriors, [weights[c] for c in model.classes])
    rated = _after(scored.withColumn("rate", F.lit(1.0)), posteriors, steps[:STEPS_AT_ONCE])
    for k in range(STEPS_AT_ONCE, len(steps), STEPS_AT_ONCE):
        rated = _after(rated.checkpoint(), posteriors, steps[k: k + STEPS_AT_ONCE])
    return rated


def drawn_copies(id_col: str = "doc_id", rate_col: str = "rate") -> F.Column:
    """How many copies of a row to take: its rate, rounded up or down by a hash of its id so that totals agree."""
    chance = F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    return F.floor(F.col(rate_col) + chance).cast("int")
