"""Test approximate aggregates, audit sampling and PageRank against exact reference results."""

import math
from collections import Counter, defaultdict

import pytest

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    amount,
    select_non_null,
    known,
    known_date,
    present,
    deduplicate,
)
from claimstar.plans.analysis import estimates
from claimstar.plans.analysis.networks import payee_network_rank
from claimstar.plans.analysis.payment_controls import payment_audit_sample
from claimstar.plans.covers_sql import payments_with
from tests.support import sort_rows, collect_sql_rows, collect_rows


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_dimension_sizes_are_within_five_percent(spark, data_dir):
    dimension_keys = {
        "dim_assure": ["assure", "immatriculation_assure"],
        "dim_police": ["numpolice"],
        "dim_intermediaire": ["codeinte"],
        "dim_lieu_surv": ["lieusini"],
    }
    exact_counts = defaultdict(Counter)
    for dimension, columns in dimension_keys.items():
        select_list = ", ".join(
            [
                "year(received_at)::TEXT AS annee",
                *(f"{present(name)} AS {name}" for name in columns),
            ]
        )
        for year, *key in collect_sql_rows(
            f"FROM {select_non_null(select_list, ALL_EXTRACTS)}", data_dir
        ):
            for period in (year, "all"):
                exact_counts[dimension, period][tuple(key)] += 1

    actual = collect_rows(estimates.approx_dimension_sizes(spark, data_dir))
    assert [row[:3] for row in actual] == sort_rows(
        (*group, counts.total()) for group, counts in exact_counts.items()
    )
    for dimension, period, _, approx_distinct in actual:
        assert approx_distinct == pytest.approx(
            len(exact_counts[dimension, period]), rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, monkeypatch
):
    # Shrink the sketch to force compaction of the larger groups, as happens at production scale.
    monkeypatch.setattr(estimates, "QUANTILE_SKETCH_SIZE", 1024)
    select_list = f"{known('codegara')} AS code, year({known_date('datesais')}) AS annee, {amount('mnt_reglement')} AS paid"
    groups_sql = f"SELECT code, annee, list(paid ORDER BY paid) FROM {select_non_null(select_list, 'claim_payments')} GROUP BY ALL"
    amounts_by_group = {
        (code, year): amounts
        for code, year, amounts in collect_sql_rows(groups_sql, data_dir)
    }

    actual = collect_rows(estimates.approx_payment_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sort_rows(
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    )
    for code, year, size, *quantiles in actual:
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.005) * size), 1)
            max_rank = math.ceil((probability + 0.005) * size)
            assert estimate in amounts_by_group[code, year][min_rank - 1 : max_rank]


def test_detects_all_hot_keys_and_excludes_rare_keys(spark, data_dir):
    rows = collect_sql_rows(
        f"SELECT {', '.join(map(present, estimates.HOT_KEY_COLUMNS))} FROM claim_payments",
        data_dir,
    )
    exact_counts = Counter(
        key
        for row in rows
        for key in zip(estimates.HOT_KEY_COLUMNS, row)
        if key[1] is not None
    )
    approx_counts = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_audit_sample_selects_one_in_fifty_payments_per_agent(spark, data_dir):
    payments_sql = f"SELECT row_id, coalesce({known('codeinte')}, 'UNKNOWN') FROM {deduplicate('claim_payments')}"
    agent_by_row_id = dict(collect_sql_rows(payments_sql, data_dir))
    sample = collect_rows(payment_audit_sample(spark, data_dir))
    payment_counts = Counter(agent_by_row_id.values())
    expected = [
        (agent, rank, count)
        for agent, count in payment_counts.items()
        for rank in range(1, math.ceil(count / 50) + 1)
    ]
    assert sort_rows(row[:3] for row in sample) == sort_rows(expected)
    assert len({row[3] for row in sample}) == len(sample) and all(
        agent_by_row_id[row[3]] == row[0] for row in sample
    )


def test_pagerank_matches_reference_power_iteration(spark, data_dir):
    payments_sql = payments_with(
        f"{known('codeinte')} AS agent, {known('nom_bene')} AS payee"
    )
    weights = defaultdict(dict)
    edges_sql = f"SELECT agent, payee, sum(amount) FROM {payments_sql} WHERE amount > 0 GROUP BY ALL"
    for agent, payee, total_paid in collect_sql_rows(edges_sql, data_dir):
        weights["agent", agent]["payee", payee] = weights["payee", payee][
            "agent", agent
        ] = float(total_paid)
    weighted_degrees = {node: sum(edges.values()) for node, edges in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(100):
        scores = {
            node: 0.15 / len(weights)
            + 0.85
            * sum(scores[src] * edges[src] / weighted_degrees[src] for src in edges)
            for node, edges in weights.items()
        }

    actual = collect_rows(payee_network_rank(spark, data_dir))
    assert [row[:3] for row in actual] == sort_rows(
        (*node, len(edges)) for node, edges in weights.items()
    )
    assert {row[:2]: row[3] for row in actual} == pytest.approx(scores, rel=1e-3)
