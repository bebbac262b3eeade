"""Test each distributed operator against a brute-force implementation in plain Python."""

import random
import statistics
from datetime import date, timedelta
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.support import (
    find_connected_components,
    create_df,
    haversine_m,
    collect_sorted_rows,
    sort_key,
)
from wellqueue.functions.geo import position
from wellqueue.operators import hot_keys, proximity, ranking
from wellqueue.operators.calendar_windows import with_trailing_moments
from wellqueue.operators.components import with_component
from wellqueue.operators.copies import count_copies, expand_copies
from wellqueue.operators.joins import join_null_safe
from wellqueue.operators.latest import earliest_per_key, latest_per_key
from wellqueue.operators.timelines import with_neighbours

NUMBERS = st.one_of(
    st.none(), st.sampled_from([0.0, -0.0, 1.0, 1.0000001]), st.floats(-1e300, 1e300)
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide partition-boundary bugs on small tables."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_latest_per_key_preserves_nulls_and_prefers_timestamped_rows(spark):
    rows = [
        ("a", 2, 1, "older id"),
        ("a", 2, 2, None),
        ("a", None, 9, "undated"),
        (None, None, 3, "only"),
    ]
    df = create_df(spark, "key string, at int, id int, note string", rows)
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at", "id"])) == [
        rows[3],
        rows[1],
    ]
    assert collect_sorted_rows(
        earliest_per_key(df, ["key"], ["id"], F.count("*").alias("n"))
    ) == [(*rows[3], 1), (*rows[0], 3)]


def test_null_join_key_matches_null_but_not_empty_string(spark):
    left = create_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right = create_df(spark, "key string, b int", [(None, 3), ("", 4)])
    assert collect_sorted_rows(join_null_safe(left, right, ["key"], "full")) == [
        (None, 1, 3),
        ("", None, 4),
        ("x", 2, None),
    ]


def test_count_and_expand_round_trip_preserves_duplicates(spark):
    df = create_df(spark, "key string", [("a",)] * 7 + [(None,)] * 3 + [("b",)])
    expanded = collect_sorted_rows(
        expand_copies(count_copies(df), chunk=3), "key", "copy_number"
    )
    assert expanded == [
        (key, i + 1)
        for key, count in ((None, 3), ("a", 7), ("b", 1))
        for i in range(count)
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a"]), NUMBERS, st.integers(1, 3)),
        min_size=30,
        max_size=60,
    )
)
def test_average_rank_counts_larger_values_and_half_the_ties(spark, rows):
    def compute_expected(group, value):
        peers = [
            other for key, other, weight in rows if key == group for _ in range(weight)
        ]
        if value is None:
            return None, len(peers)
        return sum(other is not None and other > value for other in peers) + (
            peers.count(value) + 1
        ) / 2, len(peers)

    df = create_df(
        spark,
        "id int, key string, value double, weight int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    ranked_df = ranking.average_rank(df.repartition(3), "value", ["key"], "weight")
    ranks = collect_sorted_rows(ranked_df, "id", "mean_rank", "population")
    assert ranks == [(i, *compute_expected(*row[:2])) for i, row in enumerate(rows)]


def test_exact_percentile_does_not_interpolate(spark):
    counts_df = create_df(
        spark, "value double, ties long", [(-5.0, 49), (0.0, 1), (0.001, 49), (1e9, 1)]
    )
    cumulative_df = ranking.cumulative_counts(counts_df, "value")
    percentiles = cumulative_df.agg(
        *(
            ranking.exact_percentile("value", percent)
            for percent in (49, 50, 51, 99, 100)
        )
    )
    assert tuple(percentiles.first()) == (-5.0, 0.0, 0.001, 0.001, 1e9)


def test_running_totals_handle_ties_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "a"]), rng.choice([7, 7, row_id]), row_id)
        for row_id in range(500)
    ]
    df = create_df(spark, "key string, value int, id int", rows)
    result = ranking.running_totals(
        df, [desc("value"), "id"], {"value": col("value")}, by=["key"]
    )
    for row_id, running_total, group_total in collect_sorted_rows(
        result, "id", "running_value", "total_value"
    ):
        peers = [
            (-value, peer_id) for key, value, peer_id in rows if key == rows[row_id][0]
        ]
        assert running_total == -sum(
            peer[0] for peer in peers if peer <= (-rows[row_id][1], row_id)
        )
        assert group_total == -sum(peer[0] for peer in peers)


@pytest.mark.parametrize(
    "hot_key_rows", [0, 150, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_neighbours_are_independent_of_hot_key_splitting(
    spark, monkeypatch, many_partitions, hot_key_rows
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(2)
    keys = rng.choices([None, "a", "hot", "hot"], k=400)
    marked_ids = set(rng.sample(range(400), 45))
    rows = [
        (key, rng.randrange(-9000, 9000, 100), i, i if i in marked_ids else None)
        for i, key in enumerate(keys)
    ]
    df = create_df(spark, "key string, seconds int, id int, mark int", rows)
    skewed_keys = hot_keys.HotKeys.of(df, ["key"])
    assert len(skewed_keys.counters) == {0: 3, 150: 1, 10_000: 0}[hot_key_rows]

    def compute_expected(key, seconds, row_id, _):
        marks = sorted(row[1:] for row in rows if row[0] == key and row[3] is not None)
        before = [mark[2] for mark in marks if mark[:2] < (seconds, row_id)]
        after = [mark[2] for mark in marks if mark[:2] > (seconds, row_id)]
        return row_id, before[-1] if before else None, after[0] if after else None

    duplicated_df = df.union(df.filter("id < 200"))
    order_by = ["seconds", "id"]
    result = with_neighbours(
        duplicated_df, skewed_keys, order_by, ["mark"], ["mark"], drop_repeats=True
    )
    assert collect_sorted_rows(result, "id", "previous_mark", "following_mark") == [
        compute_expected(*row) for row in rows
    ]


def test_trailing_moments_keep_precision_after_outlier_leaves_window(spark):
    rng = random.Random(3)
    values = {
        offset: rng.choice([None, 5.0, rng.uniform(1, 9)])
        for offset in rng.sample(range(80), 60)
    }
    values[10] = 1e15
    start = date(1969, 12, 1)
    df = create_df(
        spark,
        "key int, day date, value double",
        [(1, start + timedelta(offset), v) for offset, v in values.items()],
    )
    result = collect_sorted_rows(
        with_trailing_moments(df, ["key"], "day", col("value"), 7),
        "day",
        "count",
        "mean",
        "deviation",
    )
    assert len(result) == len(values)
    for day, count, mean, stddev in result:
        window = [
            v
            for offset, v in values.items()
            if 1 <= (day - start).days - offset <= 7 and v is not None
        ]
        assert count == len(window)
        assert mean == (
            pytest.approx(statistics.mean(window), rel=1e-12) if window else None
        )
        assert stddev == (
            pytest.approx(statistics.stdev(window), rel=1e-9) if count > 1 else None
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 299), st.integers(0, 299)), min_size=100, max_size=200
    )
)
@example([((step * 7) % 300, (step * 7 + 7) % 300) for step in range(298)])
@example([])
def test_connected_components_match_brute_force(spark, edges):
    nodes = spark.range(300).selectExpr("int(id) AS node")
    result = with_component(nodes, "node", create_df(spark, "a int, b int", edges))
    assert dict(collect_sorted_rows(result)) == find_connected_components(
        range(300), edges
    )


def generate_points():
    """Generate sparse, clustered and coincident points, including some across the antimeridian and near a pole."""
    rng = random.Random(4)
    coords = [(rng.uniform(28, 28.2), rng.uniform(179.9, 180.1)) for _ in range(80)]
    coords = [(lat, lon - 360 if lon > 180 else lon) for lat, lon in coords]
    coords += [(rng.gauss(28.1, 0.004), rng.gauss(179.95, 0.004)) for _ in range(90)]
    coords += [(28.1, 179.96)] * 40 + [(28.3, 179.96)] * 20
    coords += [(89.995, rng.uniform(-180, 180)) for _ in range(10)]
    rng.shuffle(coords)
    return {f"P{i:03}": coord for i, coord in enumerate(coords)}


def create_points_df(spark, points):
    df = create_df(
        spark,
        "id string, latitude double, longitude double",
        [(name, *coord) for name, coord in points.items()],
    )
    return df.select("id", position().alias("position"))


@pytest.mark.parametrize("crowded", [12, 1000], ids=["crowded", "sparse"])
def test_nearest_within_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(proximity, "CROWDED_TARGETS", crowded)
    points = generate_points()
    probes = dict(list(points.items())[:180])
    targets = dict(list(points.items())[60:])

    def compute_expected(probe):
        candidates = [
            (haversine_m(probes[probe], coord), name)
            for name, coord in targets.items()
            if name != probe
        ]
        in_radius = sorted(pair for pair in candidates if pair[0] <= 1500)
        return (
            probe,
            len(in_radius),
            *(in_radius[0][::-1] if in_radius else (None, None)),
        )

    result = proximity.nearest_within(
        create_points_df(spark, probes), create_points_df(spark, targets), 1500
    )
    assert collect_sorted_rows(result) == sorted(
        map(compute_expected, probes), key=sort_key
    )


@pytest.mark.parametrize("crowded", [12, 1000], ids=["crowded", "sparse"])
def test_clusters_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(proximity, "CROWDED_TARGETS", crowded)
    points = generate_points()
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if haversine_m(points[a], points[b]) <= 1800
    ]
    clusters = collect_sorted_rows(
        proximity.with_cluster(create_points_df(spark, points), 1800), "id", "cluster"
    )
    min_id_by_cluster = {cluster: name for name, cluster in reversed(clusters)}
    assert {
        name: min_id_by_cluster[cluster] for name, cluster in clusters
    } == find_connected_components(points, edges)
