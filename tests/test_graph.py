"""Tests comparing the graph algorithms with simple reference implementations on the same edges."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from acctrisk.graph import components, exposure, propagation, reach
from acctrisk.operators.joins import fan_out
from acctrisk.queries import graphs, graphs_sql
from acctrisk.queries.tables import Tables
from acctrisk.queries.tables_sql import TRANSFER_CTES
from tests.support import (
    accounts,
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_payments_df,
    collect_rows,
    run_sql,
)


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None:
            adjacency[src].add(dst)
    return adjacency


def find_reachable_nodes(start, adjacency):
    visited, frontier = {start}, {start}
    while frontier := {dst for src in frontier for dst in adjacency[src]} - visited:
        visited |= frontier
    return visited


def reverse_edges(edges):
    return [(dst, src) for src, dst in edges]


def load_transfers_and_alerts(input_dir):
    alerted = {
        acct
        for (acct,) in collect_rows(
            run_sql(f"WITH {TRANSFER_CTES} FROM alerted", input_dir)
        )
    }
    return (
        collect_rows(
            run_sql(
                f"WITH {TRANSFER_CTES} SELECT from_acct, to_acct, moment FROM txn",
                input_dir,
            )
        ),
        alerted,
    )


@pytest.fixture(scope="module")
def tangle():
    """Return edges covering a long chain, a long cycle, chained 2-cycles, a star, a sparse random graph, a self-loop and nulls."""
    rng = random.Random(9)
    edges = list(pairwise(f"chain{n}" for n in rng.sample(range(200), 200)))
    edges += [(f"cycle{n}", f"cycle{(n + 1) % 40}") for n in range(40)] + [
        ("cycle3", "chain5")
    ]
    for n in range(3):
        edges += [
            (f"left{n}", f"right{n}"),
            (f"right{n}", f"left{n}"),
            (f"right{n}", f"left{n + 1}"),
        ]
    edges += [("star", f"ray{n}") for n in range(120)] + [("ray1", "star")]
    edges += [(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(55)]
    return list(dict.fromkeys(edges)) + [
        ("self", "self"),
        ("loose", None),
        (None, "end"),
        (None, None),
    ]


def test_connected_components_match_bfs(either, tangle):
    alerted = {"chain7", "cycle1", "self", "absent"}
    adjacency = build_adjacency_list(tangle + reverse_edges(tangle))
    component_by_acct = {
        acct: find_reachable_nodes(acct, adjacency)
        for edge in tangle
        for acct in edge
        if acct
    }
    expected = [
        (acct, min(component), len(component), len(component & alerted))
        for acct, component in component_by_acct.items()
    ]
    assert_rows_equal(
        components.find_connected_components(
            make_payments_df(either, *tangle), accounts(either, *alerted, "self", None)
        ),
        expected,
    )


def test_rings_are_strongly_connected_components_of_alerted_accounts(spark, tangle):
    alerted = {acct for edge in tangle for acct in edge if acct} - {"r1"}
    edges = [(src, dst) for src, dst in tangle if src != dst and {src, dst} <= alerted]
    successors = build_adjacency_list(edges)
    predecessors = build_adjacency_list(reverse_edges(edges))
    component_by_acct = {
        acct: find_reachable_nodes(acct, successors)
        & find_reachable_nodes(acct, predecessors)
        for acct in alerted
    }
    expected = [
        (
            acct,
            min(component),
            len(component),
            sum({src, dst} <= component for src, dst in edges),
        )
        for acct, component in component_by_acct.items()
        if len(component) > 1
    ]
    assert_rows_equal(
        components.find_rings(
            make_payments_df(spark, *tangle, *tangle), accounts(spark, *alerted, None)
        ),
        expected,
    )


def test_hop_distances_are_unbounded_and_break_ties_by_smallest_alerted_account(spark):
    chain = [f"link{hops}" for hops in range(1, 24)]
    edges = [
        ("b", chain[0]),
        ("a", chain[0]),
        ("0", "b"),
        *pairwise(chain),
        ("unreached", "a"),
    ]
    expected = [(acct, 0, acct) for acct in ("0", "a", "b", "idle")] + [
        (acct, n, "a") for n, acct in enumerate(chain, 1)
    ]
    assert_rows_equal(
        reach.hop_distances(
            make_payments_df(spark, *edges), accounts(spark, "0", "a", "b", "idle")
        ),
        expected,
    )


def test_earliest_arrivals_require_strictly_increasing_timestamps(spark):
    rows = [
        ("A", "B", "1", "5"),
        ("B", "C", "1", "5"),
        ("B", "D", "1", "4"),
        ("A", "E", "1", "1"),
        ("E", "F", "1", "2"),
        ("F", "A", "1", "3"),
    ]
    arrival_days = {"B": 5, "E": 1, "F": 2}
    for extra_rows, updated_days in (
        ([], {}),
        ([("F", "B", "1", "3")], {"B": 3, "C": 5, "D": 4}),
    ):
        expected = [
            (acct, day * 86_400.0 + 36_000)
            for acct, day in (arrival_days | updated_days).items()
        ]
        assert_rows_equal(
            reach.earliest_arrivals(
                make_payments_df(spark, *rows, *extra_rows), accounts(spark, "A")
            ),
            expected,
        )


def test_earliest_arrivals(at_scale, awkward_dir):
    transfers, alerted = load_transfers_and_alerts(awkward_dir)
    arrival_times = {}
    for src, dst, timestamp in sorted(
        (row for row in transfers if None not in row), key=lambda row: row[2]
    ):
        if (
            src in alerted or arrival_times.get(src, timestamp) < timestamp
        ) and dst not in alerted:
            arrival_times.setdefault(dst, timestamp)
    assert_rows_equal(
        graphs.time_ordered_reach(at_scale, awkward_dir), list(arrival_times.items())
    )


def test_risk_propagation_matches_personalised_pagerank(at_scale, awkward_dir):
    transfers, alerted = load_transfers_and_alerts(awkward_dir)
    edges = [
        (src, dst) for src, dst, _ in transfers if src != dst and None not in (src, dst)
    ]
    out_degree = Counter(src for src, _ in edges)
    restart_probs = {
        acct: (acct in alerted) / len(alerted)
        for row in transfers
        for acct in {*row[:2], *alerted} - {None}
    }
    risk = restart_probs
    for _ in range(20):
        dangling_mass = sum(
            value for acct, value in risk.items() if not out_degree[acct]
        )
        incoming_risk = {
            acct: dangling_mass * prob for acct, prob in restart_probs.items()
        }
        for src, dst in edges:
            incoming_risk[dst] += risk[src] / out_degree[src]
        risk = {
            acct: 0.15 * restart_probs[acct] + 0.85 * incoming_risk[acct]
            for acct in restart_probs
        }
    assert_rows_equal(
        graphs.alert_risk_propagation(at_scale, awkward_dir), list(risk.items()), 1e-12
    )


def test_risk_is_zero_without_alerts(spark):
    assert_rows_equal(
        propagation.propagate_risk(
            make_payments_df(spark, ("A", "B")), accounts(spark, None)
        ),
        [("A", 0.0), ("B", 0.0)],
    )


def test_exposure_does_not_enumerate_paths_with_many_hubs(spark, monkeypatch):
    joined_dfs = []
    monkeypatch.setattr(
        exposure,
        "fan_out",
        lambda *args: joined_dfs.append(fan_out(*args)) or joined_dfs[-1],
    )
    candidates = list("abc")
    alerted = list("XYZ")
    hubs = [f"hub{n}" for n in range(1100)]
    transfers_df = make_payments_df(
        spark, *product(candidates, hubs), *product(hubs, alerted)
    )
    exposure_df = exposure.compute_alert_exposure(
        transfers_df,
        accounts(spark, *alerted),
        accounts(spark, *candidates),
        hub_pairs=8,
    )
    assert_rows_equal(
        exposure_df.select("acct", "alerted_downstream"),
        [(acct, 3) for acct in candidates],
    )
    assert sum(df.count() for df in joined_dfs) == len(hubs)


def test_exposure_does_not_enumerate_pairs_of_distinct_hub_sets(either, monkeypatch):
    joined_dfs = []
    rng = random.Random(1)
    hubs = [f"hub{n}" for n in range(30)]
    monkeypatch.setattr(
        exposure,
        "fan_out",
        lambda *args: joined_dfs.append(fan_out(*args)) or joined_dfs[-1],
    )
    candidate_hubs, alert_hubs = (
        {f"{prefix}{n}": set(rng.sample(hubs, 5)) for n in range(300)}
        for prefix in "ca"
    )
    edges = [(acct, hub) for acct in candidate_hubs for hub in candidate_hubs[acct]] + [
        (hub, a) for a in alert_hubs for hub in alert_hubs[a]
    ]
    exposure_df = exposure.compute_alert_exposure(
        make_payments_df(either, *edges),
        accounts(either, *alert_hubs),
        accounts(either, *candidate_hubs),
        8,
    )
    expected = [
        (acct, sum(bool(out_hubs & in_hubs) for in_hubs in alert_hubs.values()))
        for acct, out_hubs in candidate_hubs.items()
    ]
    assert_rows_equal(exposure_df.select("acct", "alerted_downstream"), expected)
    assert sum(df.count() for df in joined_dfs) <= 5 * len(candidate_hubs)


@pytest.mark.parametrize("hub_pairs", [0, 4, 12])
def test_exposure_is_exact_regardless_of_hub_threshold(spark, awkward_dir, hub_pairs):
    tables = Tables(spark, awkward_dir)
    exposure_df = exposure.compute_alert_exposure(
        tables.transfers, tables.alerts, tables.roster, hub_pairs
    )
    assert_matches_sql(exposure_df, graphs_sql.CANDIDATE_ALERT_EXPOSURE, awkward_dir)


@pytest.mark.parametrize("size", ["awkward", "sf0.01"])
def test_approx_two_hop_reach_is_within_tolerance(spark, awkward_dir, size):
    input_dir = awkward_dir if size == "awkward" else data_dir(size)
    edges = [row[:2] for row in load_transfers_and_alerts(input_dir)[0]]
    adjacency = build_adjacency_list(edges + reverse_edges(edges))
    estimates = dict(collect_rows(graphs.approx_two_hop_reach(spark, input_dir)))
    assert estimates.keys() == {
        acct for _, acct in collect_rows(Tables(spark, input_dir).entries)
    } - {None}
    for acct, estimate in estimates.items():
        exact_count = len(
            {acct}.union(
                adjacency[acct],
                *(adjacency[neighbour] for neighbour in adjacency[acct]),
            )
        )
        assert estimate == pytest.approx(exact_count, rel=0.05)
