"""Compare skew-resistant operators with brute-force implementations on synthetic data with a hot key."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimstar.operators import pagerank
from claimstar.operators.components import connected_components
from claimstar.operators.distances import nearest_sources
from claimstar.operators.lookup import anti_join_history, skew_join, as_of_join
from claimstar.operators.ordered import exact_quantiles, running_totals, with_previous
from claimstar.operators.sampling import stratified_sample
from claimstar.operators.similarity import similar_pairs
from claimstar.session import configured
from claimstar.storage.scratch import materialize
from tests.support import day, create_df, sort_rows, collect_rows


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return (group, id, value) rows where one group holds about half the rows and most others have one or two."""
    rng = random.Random(0)
    return [
        (rng.choice(["hot", f"g{rng.randrange(300)}"]), id_, rng.randrange(-5, 40))
        for id_ in range(1000)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_df(spark, "grp string, id bigint, value bigint", skewed_rows)


def group_rows(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def max_partition_size(df) -> int:
    return max(
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, at_scale, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id % 100 END AS key"
    df = materialize(spark.range(12_000).selectExpr("id", key_expr), "rows")
    lookup_df = spark.range(0, 50, 2).selectExpr("id AS key", "id * 10 AS value")
    assert collect_rows(skew_join(df, lookup_df, ["key"], how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, at_scale):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS value")
    assert (
        max_partition_size(df.join(lookup_df, "key", "left").filter("value >= 0"))
        > 60_000
    )
    assert (
        max_partition_size(skew_join(df, lookup_df, ["key"]).filter("value >= 0"))
        < 30_000
    )


def test_skew_join_distributes_hot_key_from_single_input_partition(spark, at_scale):
    df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "id", "IF(id % 3 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS value")
    assert (
        max_partition_size(
            skew_join(df, lookup_df, ["key"], spread_by=["id"]).filter("value >= 0")
        )
        < 30_000
    )


@pytest.mark.parametrize(
    "limit", ["-1", "20kB", "10MB"], ids=["neither small", "batch small", "both small"]
)
def test_anti_join_history_returns_only_new_keys(spark, limit):
    history_df = materialize(
        spark.range(90_000).selectExpr("IF(id % 3 = 0, 0, id) AS key"), "history"
    )
    batch_df = create_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (1, "seen"), (3, "new"), (-1, "new too")],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert collect_rows(anti_join_history(batch_df, history_df, "key")) == [
            (-1, "new too"),
            (3, "new"),
        ]


def test_as_of_join_matches_latest_row_on_or_before_date(spark, skewed_rows):
    dated_rows = [
        (group, id_, day("2024-01-01") + datetime.timedelta(value))
        for group, id_, value in skewed_rows
    ]
    history = {(group, date): id_ for group, id_, date in dated_rows[:60]}
    joined_df = as_of_join(
        create_df(spark, "grp string, id bigint, day date", dated_rows),
        create_df(
            spark,
            "grp string, since date, found bigint",
            ((*key, id_) for key, id_ in history.items()),
        ),
        ["grp"],
        "day",
        "since",
    )

    def get_latest_id(group, date):
        return history.get(
            max(
                (key for key in history if key[0] == group and key[1] <= date),
                default=None,
            )
        )

    assert dict(collect_rows(joined_df.select("id", "found"))) == {
        id_: get_latest_id(group, date) for group, id_, date in dated_rows
    }


def test_running_totals_accumulate_across_partitions(skewed, skewed_rows, at_scale):
    totals_df = running_totals(
        skewed,
        ["grp"],
        [F.desc("value"), "id"],
        {"total": F.col("value"), "place": F.lit(1)},
    )
    expected = []
    for rows in group_rows(skewed_rows).values():
        rows.sort(key=lambda row: (-row[2], row[1]))
        expected += zip(
            (row[1] for row in rows),
            itertools.accumulate(row[2] for row in rows),
            itertools.count(1),
        )
    assert collect_rows(totals_df.select("id", "total", "place")) == sort_rows(expected)
    assert max_partition_size(totals_df.filter("place > 0")) < len(
        group_rows(skewed_rows)["hot"]
    )


@pytest.mark.parametrize("size", [1000, 5])
def test_with_previous_computes_lag_across_partitions(
    spark, skewed_rows, at_scale, size
):
    rows = (
        [("hot", *row[1:]) for row in skewed_rows[:size]] if size < 10 else skewed_rows
    )
    lagged_df = with_previous(
        create_df(spark, "grp string, id bigint, value bigint", rows),
        ["grp"],
        ["value", "id"],
    )
    expected = {}
    for group in group_rows(rows).values():
        ids = [id_ for _, id_, _ in sorted(group, key=lambda row: (row[2], row[1]))]
        expected |= dict(zip(ids, [None, *ids]))
    assert dict(collect_rows(lagged_df.select("id", "previous.id"))) == expected


def test_quantiles_are_exact(skewed, skewed_rows, at_scale):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    expected = [
        (
            group,
            *(
                sorted(row[2] for row in rows)[math.ceil(q * len(rows)) - 1]
                for q in quantiles.values()
            ),
        )
        for group, rows in group_rows(skewed_rows).items()
    ]
    assert collect_rows(
        exact_quantiles(skewed, ["grp"], "value", quantiles)
    ) == sort_rows(expected)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(
    spark, skewed, skewed_rows
):
    def draw_sample(df, seed: int) -> list[tuple]:
        return collect_rows(
            stratified_sample(df, ["grp"], "id", 7, seed).select(
                "grp", "draw_no", "group_size", "id"
            )
        )

    sample = draw_sample(skewed, 1)
    group_sizes = Counter(row[0] for row in skewed_rows)
    expected = [
        (group, draw, size)
        for group, size in group_sizes.items()
        for draw in range(1, math.ceil(size / 7) + 1)
    ]
    assert sort_rows(row[:3] for row in sample) == sort_rows(expected)
    assert len({row[3] for row in sample}) == len(sample) and all(
        skewed_rows[row[3]][0] == row[0] for row in sample
    )
    assert 380 < np.mean([row[3] for row in sample if row[0] == "hot"]) < 620
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            draw_sample(skewed.orderBy(F.desc("id")), 1)
            == sample
            != draw_sample(skewed, 2)
        )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_similar_pairs_finds_all_matches_in_short_strings_and_dense_blocks(spark):
    short_names = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("a📎", repeat=size)
    ]
    rng = random.Random(0)
    prefixed_names = {
        f"Societe de transport {''.join(rng.choices('abcde', k=rng.randint(3, 5)))}"
        for _ in range(260)
    }
    blocks = {
        "short": [*short_names, "A", "Aa"],
        "crowded": [*prefixed_names, "Societe de transport", "ociete de transport abc"],
    }
    df = create_df(
        spark,
        "plate string, name string",
        [(plate, name) for plate in blocks for name in blocks[plate] * 2],
    )
    pairs = (
        (plate, *pair)
        for plate in blocks
        for pair in itertools.combinations(sorted(blocks[plate]), 2)
    )
    distances = (
        (plate, a, b, edit_distance(a.upper(), b.upper())) for plate, a, b in pairs
    )
    matches_df = similar_pairs(df, "plate", "name", F.upper("name"))
    assert collect_rows(matches_df) == sort_rows(
        row for row in distances if row[3] <= 2
    )


@pytest.fixture(scope="module")
def links() -> list[tuple[str, str]]:
    """Return graph edges forming a long path, a star, a cycle with a duplicate edge, and random pairs."""
    rng = random.Random(0)
    path_edges = itertools.pairwise(f"chain{i}" for i in rng.sample(range(120), 120))
    star_edges = (("hub", f"spoke{i}") for i in range(80))
    random_edges = (
        tuple(f"n{i}" for i in rng.sample(range(150), 2)) for _ in range(110)
    )
    return [
        *path_edges,
        *star_edges,
        *random_edges,
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r1"),
        ("r2", "r1"),
    ]


def breadth_first_search(edges, sources) -> dict[str, tuple[int, str]]:
    visited = {source: (0, source) for source in sources}
    for distance in itertools.count(1):
        frontier = [
            (b, visited[a][1])
            for edge in edges
            for a, b in (edge, edge[::-1])
            if a in visited and b not in visited
        ]
        if not frontier:
            return visited
        visited |= {
            node: (distance, source) for node, source in sorted(frontier, reverse=True)
        }


def test_connected_components_match_breadth_first_search(spark, links):
    components = group_rows(
        collect_rows(
            connected_components(create_df(spark, "a string, b string", links)).select(
                "piece", "node"
            )
        )
    )
    node_sets = [{node for _, node in members} for members in components.values()]
    assert sum(map(len, node_sets)) == len({node for edge in links for node in edge})
    assert all(
        nodes == set(breadth_first_search(links, [min(nodes)])) for nodes in node_sets
    )


def test_bounded_subgraphs_respect_edge_limit_and_component_boundaries(spark, links):
    subgraphs = group_rows(
        collect_rows(
            connected_components(
                create_df(spark, "a string, b string", links), 30
            ).select("piece", "node")
        )
    )
    assert [
        node
        for _, node in next(rows for rows in subgraphs.values() if rows[0][1] == "hub")
    ] == ["hub"]
    for nodes in (
        {node for _, node in rows} for rows in subgraphs.values() if len(rows) > 1
    ):
        assert sum(not nodes.isdisjoint(edge) for edge in links) <= 30
        assert nodes <= set(breadth_first_search(links, [min(nodes)]))


@pytest.mark.parametrize("links_per_piece", [10_000, 60])
def test_nearest_sources_match_breadth_first_search(spark, links, links_per_piece):
    sources = ["chain7", "chain50", "spoke3", "spoke11", "n1", "n2", "n3", "alone"]
    sources_df = create_df(spark, "node string", [(source,) for source in sources * 2])
    distances_df = nearest_sources(
        create_df(spark, "a string, b string", links), sources_df, links_per_piece
    )
    assert collect_rows(distances_df) == sort_rows(
        (node, *nearest)
        for node, nearest in breadth_first_search(links, sources).items()
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, links, monkeypatch):
    monkeypatch.setattr(pagerank, "LINKS_PER_SHARE", 30)
    rng = random.Random(0)
    weights = {edge: 10.0 ** rng.randint(-2, 6) for edge in links}
    nodes = sorted(
        {endpoint for edge in weights for endpoint in zip(("left", "right"), edge)}
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (left, right), weight in weights.items():
        i = nodes.index(("left", left))
        j = nodes.index(("right", right))
        adjacency[i, j] = adjacency[j, i] = weight
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    edges_df = create_df(
        spark,
        "left string, right string, weight double",
        ((*edge, weights[edge]) for edge in weights),
    )
    ranks = sorted(collect_rows(pagerank.bipartite_pagerank(edges_df)))
    assert [row[:3] for row in ranks] == [
        (*node, degree) for node, degree in zip(nodes, (adjacency > 0).sum(0))
    ]
    assert [row[3] for row in ranks] == pytest.approx(expected, rel=1e-3)
