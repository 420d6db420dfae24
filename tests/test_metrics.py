import random

import pytest

from acctrisk.operators import metrics
from tests.support import accounts, assert_rows_equal, pairwise_auc, collect_rows, table


def test_weighted_log_loss_divides_by_account_count_not_total_weight(spark):
    scores_df = table(spark, "label int, logit double", [(1, 0.0), (0, 2.0), (1, -1.0)])
    assert_rows_equal(
        metrics.weighted_log_loss(scores_df, [], 3.0), [(3, 2.715385)], 1e-6
    )


def test_auc_gives_half_credit_to_tied_scores(spark):
    scores_df = table(
        spark, "label int, logit double", [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]
    )
    assert_rows_equal(metrics.roc_auc(scores_df), [(2, 2, 0.875)])


def test_exact_auc_and_bounds_agree_with_pairwise_auc(either):
    rng = random.Random(3)
    samplers = {
        "smooth": lambda label: rng.gauss(label, 1),
        "mostly tied": lambda label: rng.choice([0.0, -0.0, 0.0, rng.gauss(label, 1)]),
        "extreme": lambda label: rng.choice(
            [900.0, -900.0, 1e-12 * rng.gauss(label, 1)]
        ),
        "constant": lambda label: 2.0,
        "one narrow spike": lambda label: rng.gauss(0, 1e-9 if label else 1),
    }
    groups = {
        name: [(label, sampler(label)) for label in [0] * 1200 + [1] * 300]
        for name, sampler in samplers.items()
    }
    groups |= {"no positives": [(0, 1.0)], "no negatives": [(1, 1.0), (1, 2.0)]}
    scores_df = table(
        either,
        "shape string, label int, logit double",
        [(name, *row) for name in groups for row in groups[name]],
    )
    expected_aucs = {name: pairwise_auc(rows) for name, rows in groups.items()}

    assert_rows_equal(
        metrics.roc_auc(scores_df, ["shape"]).select("shape", "auc"),
        list(expected_aucs.items()),
    )
    bounds = collect_rows(metrics.roc_auc_bounds(scores_df, ["shape"]))
    assert {name: row_count for name, row_count, _, _ in bounds} == {
        name: len(rows) for name, rows in groups.items()
    }
    for name, _, lower, upper in bounds:
        if expected_aucs[name] is None:
            assert (lower, upper) == (None, None)
        else:
            assert 0 <= lower <= expected_aucs[name] <= upper <= min(1, lower + 0.01)


@pytest.mark.parametrize(
    "aucs, limit, expected",
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], 9, (2, 0.7, 4, True)),
        ([0.6, 0.7, 0.7, 0.65, 0.9], 3, (2, 0.7, 3, False)),
        ([0.6, 0.5, 0.5], 3, (1, 0.6, 3, True)),
        ([None, 0.0, None, 0.1], 9, (4, 0.1, 4, False)),
        ([None, None, 0.9], 9, (None, None, 2, True)),
        ([], 9, (None, None, None, False)),
    ],
)
def test_early_stopping_with_a_patience_of_two(spark, aucs, limit, expected):
    history_df = table(
        spark,
        "run_id long, epoch int, auc double",
        [(1, epoch, auc) for epoch, auc in enumerate(aucs, 1)],
    )
    runs_df = table(
        spark, "run_id long, epochs int, early_stopping_patience int", [(1, limit, 2)]
    )
    assert_rows_equal(
        metrics.replay_early_stopping(history_df, runs_df), [(1, *expected)]
    )
