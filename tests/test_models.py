"""Test model labels against reference SQL, accuracy on held-out data, and the absence of label leakage."""

import numpy as np
import pandas as pd
import pytest

from claimstar.functions.rules_sql import (
    amount,
    select_non_null,
    cover_key,
    known,
    known_date,
)
from claimstar.plans.analysis.models import (
    agent_segments,
    claim_cost_model,
    fraud_score_model,
    reopening_risk_model,
)
from claimstar.plans.covers_sql import REOPENED, closures_with
from tests.support import parse_timestamp, collect_sql_rows, collect_rows, write_tables

FIRST_IS_HELD_OUT = "arg_min(year(received_at), row_id) >= 2025"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_fraud_model_labels_and_scores_every_claim(spark, odd_dir):
    expected_sql = f"""
        SELECT {known("sinistre")} AS claim, {FIRST_IS_HELD_OUT},
               bool_or(decision_final_investigation = 'FRAUDE') IS TRUE
        FROM claim_openings WHERE claim IS NOT NULL GROUP BY claim
    """
    rows = collect_rows(fraud_score_model(spark, odd_dir))
    assert [row[:3] for row in rows] == collect_sql_rows(expected_sql, odd_dir) and all(
        0 <= row[3] <= 1 for row in rows
    )


def test_cost_model_returns_actual_and_predicted_cost_for_every_cover(spark, odd_dir):
    costs_sql = select_non_null(
        f"{cover_key('numesini')}, {amount('mnt_reglement')} AS cost", "claim_closures"
    )
    expected_sql = f"""
        SELECT claim, codegara, {FIRST_IS_HELD_OUT}, max(cost) FILTER (cost > 0)
        FROM {select_non_null(f"{cover_key('sinistre')}, received_at, row_id", "claim_openings")}
        LEFT JOIN {costs_sql} USING (claim, codegara) GROUP BY claim, codegara
    """
    rows = collect_rows(claim_cost_model(spark, odd_dir))
    assert [row[:4] for row in rows] == collect_sql_rows(expected_sql, odd_dir) and all(
        0 < row[4] < np.inf for row in rows
    )


def test_reopening_model_labels_and_scores_every_closure(spark, odd_dir):
    expected_sql = f"""
        SELECT row_id, year(closed_on) >= 2025, bool_or(on_day - closed_on BETWEEN 0 AND 180) IS TRUE
        FROM {closures_with(f"{cover_key('numesini')}, {known_date('date_cloture')} AS closed_on")}
        LEFT JOIN {REOPENED} USING (claim, codegara) GROUP BY row_id, closed_on
    """
    rows = collect_rows(reopening_risk_model(spark, odd_dir))
    assert [row[:3] for row in rows] == collect_sql_rows(expected_sql, odd_dir) and all(
        0 <= row[3] <= 1 for row in rows
    )


@pytest.mark.parametrize(
    ("model", "label", "least"),
    [(fraud_score_model, "is_fraud", 0.65), (reopening_risk_model, "reopened", 0.72)],
)
def test_held_out_auc_meets_threshold(spark, large_dir, model, label, least):
    held_out = model(spark, large_dir).where("held_out").toArrow().to_pandas()
    assert area_under_curve(held_out[label], held_out.score) >= least


def test_cost_model_outperforms_cover_code_mean_baseline(spark, large_dir):
    covers = claim_cost_model(spark, large_dir).dropna().toArrow().to_pandas()
    covers["cost"] = np.log(covers.actual_cost.astype(float))
    training = covers[~covers.held_out]
    held_out = covers[covers.held_out]
    baseline = held_out.codegara.map(training.groupby("codegara").cost.mean()).fillna(
        training.cost.mean()
    )
    log_mae = (np.log(held_out.predicted_cost) - held_out.cost).abs().mean()
    assert log_mae <= 0.9 * (baseline - held_out.cost).abs().mean()


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(held_out_decision: str) -> list[float]:
        rows = [
            {
                "received_at": parse_timestamp(f"{year}-03-01"),
                "sinistre": f"{year}/{i}",
                "codnatsi": claim_type,
            }
            | {
                "decision_final_investigation": (
                    held_out_decision if year == 2025 else decision
                )
            }
            for year in (2024, 2025)
            for i, (claim_type, decision) in enumerate(
                [("theft", "FRAUDE"), ("glass", None), ("theft", None)] * 5
            )
        ]
        data_dir = write_tables(tmp_path / held_out_decision, claim_openings=rows)
        return [
            score
            for _, score in collect_rows(
                fraud_score_model(spark, data_dir).select("claim", "score")
            )
        ]

    scores = compute_scores("FRAUDE")
    assert (
        scores == pytest.approx(compute_scores("CONFORME"))
        and max(scores) > min(scores) + 0.1
    )


def test_models_predict_constant_without_usable_training_data(spark, tmp_path):
    rows = [{"sinistre": claim, "codegara": "1", "codnatsi": claim} for claim in "AB"]
    data_dir = write_tables(tmp_path, claim_openings=rows)
    assert {row[3] for row in collect_rows(fraud_score_model(spark, data_dir))} == {0.5}
    assert {row[4] for row in collect_rows(claim_cost_model(spark, data_dir))} == {1.0}


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_agents_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    measures_sql = (
        f"{known_date('date_cloture')} - {known_date('date_ouverture')} AS days, "
    )
    measures_sql += f"{amount('mnt_reserve')} AS reserve, {amount('mnt_reglement')} AS paid, {known('codeinte')} AS agent"
    means_sql = f"""
        SELECT agent, avg(ln(1 + days)), avg(ln(1 + reserve)), avg(ln(1 + paid)) FROM {closures_with(measures_sql)}
        WHERE least(days, reserve, paid) >= 0 GROUP BY agent
    """
    rows = sorted(collect_rows(agent_segments(spark, data_dir)))
    expected = sorted(collect_sql_rows(means_sql, data_dir))
    assert [row[0] for row in rows] == [row[0] for row in expected]
    features, segments = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    assert features == pytest.approx(np.array([row[1:] for row in expected]))

    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == {0, 1, 2, 3}
    distances = np.stack(
        [
            ((features - features[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(4)
        ]
    )
    assigned_distances = distances[segments, np.arange(len(features))]
    assert (
        assigned_distances <= distances.min(0)
    ).mean() >= 0.98 and assigned_distances.sum() <= 0.55 * (features**2).sum()
