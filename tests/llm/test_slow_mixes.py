"""Mixing rates where the domains are hard to tell apart."""

import pytest

from fleetlens.llm import mixing


def test_weakly_separated_domains_meet_their_targets(spark):
    groups = spark.createDataFrame([(0.6, 0.4, 1000), (0.4, 0.6, 1000)], "a double, b double, tokens long").coalesce(1)
    steps, gap = mixing.fit_rates(groups, ["a", "b"], [0.55, 0.45])
    assert len(steps) > 40 and gap <= mixing.TOLERANCE
    # Out of reach: the first row alone at rate x comes closest, with x = (0.6 * 0.9 + 0.4 * 0.1) / (0.6 ** 2 + 0.4 ** 2).
    _, gap = mixing.fit_rates(groups, ["a", "b"], [0.9, 0.1])
    assert gap == pytest.approx(0.4 * 0.58 / 0.52 - 0.1, abs=0.001)
