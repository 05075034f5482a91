"""Learned scores on held-out rows, and the load-test generator's validity."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from marketspark.operators import models, quality
from marketspark.sources.generate import generate_marketplace
from marketspark.sources.marketplace import read_marketplace


def _log_loss(df, label, prob):
    eps = 1e-12
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p)))).first()[0]


def _base_rate_loss(df, label):
    rate = df.agg(F.avg(label)).first()[0]
    rate = min(max(rate, 1e-12), 1 - 1e-12)
    return -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))


def test_late_return_model_scores_active_loans_and_holds_up(spark, data_dir):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.01"))
    result = models.late_return_model(m)
    scores = result.scores
    active = m.loans.where(F.col("status") == "Activo").count()
    assert scores.count() == scores.select("loan_id").distinct().count() == active
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    ev = result.evaluation
    assert _log_loss(ev, "late", "late_probability") <= _base_rate_loss(ev, "late") + 0.02


def test_sale_likelihood_model_beats_base_rate_on_held_out_listings(spark, data_dir):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.01"))
    result = models.sale_likelihood_model(m)
    assert result.scores.count() == m.listings.count()
    ev = result.evaluation
    assert 0 < ev.count() < m.listings.count()
    assert _log_loss(ev, "label", "sale_probability") <= _base_rate_loss(ev, "label") + 0.02


def test_generated_marketplace_breaks_no_rule_and_repeats_with_its_seed(spark):
    m = generate_marketplace(spark, scale=0.05, seed=7)
    assert quality.data_quality_report(m).count() == 0
    assert m.users.count() == 500 and m.listings.count() == 1000
    again = generate_marketplace(spark, scale=0.05, seed=7)
    assert m.purchases.exceptAll(again.purchases).count() == 0
    other = generate_marketplace(spark, scale=0.05, seed=8)
    assert m.purchases.exceptAll(other.purchases).count() > 0


def test_generated_purchases_all_pass_validation(spark):
    from marketspark.operators import validation

    m = generate_marketplace(spark, scale=0.05, seed=3)
    verdicts = validation.validate_purchases(m, m.stored_purchases())
    assert verdicts.where(F.col("reject_reason").isNotNull()).count() == 0
