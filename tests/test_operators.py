"""Compare operators with window functions and Python reference implementations on skewed data."""

import random
import statistics
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.operators import graph
from creatorloom.operators.joins import tiled_cross_join, skew_safe_join
from creatorloom.operators.ordered import (
    OrderedGroups,
    as_of_join,
    clamp_near_median,
    compute_exact_medians,
    with_rank,
)
from creatorloom.operators.rows import (
    conform_to_schema,
    earliest_per_key,
    latest_per_key,
)
from creatorloom.operators.similarity import fuzzy_join_names
from creatorloom.operators.staging import IterationStager
from tests.support.brute_force import grouped
from tests.support.tables import assert_same_rows, final_plan, collect_rows


@pytest.fixture(scope="module")
def readings(spread_spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaaaaabcdefg"),
            time,
            rng.randrange(9),
            rng.choice([None] * 40 + [time]),
        )
        for time in range(150)
    ]
    return spread_spark.createDataFrame(
        rows, "key string, time int, value bigint, rare int"
    )


def make_edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "source bigint, target bigint")


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, None)], "key string, seq int, v string"
    )
    assert collect_rows(latest_per_key(df, ["key"], ["seq"])) == [
        {"key": "k", "seq": 2, "v": None}
    ]
    assert collect_rows(earliest_per_key(df, ["key"], ["seq"])) == [
        {"key": "k", "seq": 1, "v": "old"}
    ]


def test_conform_adds_missing_columns_as_typed_nulls(spark):
    conformed = conform_to_schema(
        spark.sql("SELECT 'x' AS extra, 5L AS b"), {"a": "string", "b": "int"}
    )
    assert conformed.dtypes == [("a", "string"), ("b", "int")]
    assert collect_rows(conformed) == [{"a": None, "b": 5}]


def test_skewed_group_is_split_into_multiple_slices(readings):
    sliced = OrderedGroups.of(readings, ["key"], ["time"]).sliced
    assert sliced.filter("key = 'a'").select("_slice").distinct().count() >= 3


@pytest.mark.parametrize("history_length", [3, 50])
def test_ordered_groups_match_window_functions(readings, history_length):
    actual = (
        OrderedGroups.of(readings, ["key"], ["time"])
        .with_previous("last_rare", "rare")
        .with_history("history", "value", history_length)
        .with_running_sum("running", "value", total="total")
        .rows
    )
    window = Window.partitionBy("key").orderBy("time")
    history = F.collect_list("value").over(window.rowsBetween(-history_length, -1))
    expected = readings.select(
        "*",
        F.max("rare")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last_rare"),
        F.reverse(history).alias("history"),
        F.sum("value").over(window).alias("running"),
        F.sum("value").over(Window.partitionBy("key")).alias("total"),
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("column", ["value", "time"])
def test_exact_medians(readings, column):
    expected = [
        {"key": key, "median": float(statistics.median(row[column] for row in rows))}
        for key, rows in grouped(collect_rows(readings), "key").items()
    ]
    assert_same_rows(
        collect_rows(compute_exact_medians(readings, ["key"], column, "median")),
        expected,
    )


def test_clamping_reduces_cardinality_and_preserves_medians(spread_spark):
    df = spread_spark.range(30_001).selectExpr(
        "CASE WHEN id < 6 THEN 'few' WHEN id < 1006 THEN 'even' ELSE 'odd' END AS key",
        "double(hash(id)) AS value",
    )
    clamped = clamp_near_median(df, ["key"], "value")
    assert clamped.distinct().count() < 500
    expected = df.groupBy("key").agg(F.median("value").alias("median"))
    assert_same_rows(
        collect_rows(compute_exact_medians(clamped, ["key"], "value", "median")),
        collect_rows(expected),
    )


def test_ties_share_a_rank_and_leave_a_gap(readings):
    rows = collect_rows(with_rank(readings, "value", "rank"))
    assert len(rows) == readings.count()
    for row in rows:
        assert row["rank"] == 1 + sum(other["value"] > row["value"] for other in rows)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spread_spark, forward):
    rng = random.Random(4)
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour) for hour in range(12)
    ]
    events = [(rng.choice("aaabc"), rng.choice(timestamps), i) for i in range(90)]
    observations = [
        (rng.choice("aaabd"), rng.choice(timestamps[2:9]), i) for i in range(20)
    ]
    joined = as_of_join(
        spread_spark.createDataFrame(events, "key string, at timestamp, event int"),
        spread_spark.createDataFrame(
            observations, "key string, seen_at timestamp, seq bigint"
        ),
        "key",
        "at",
        ["seen_at", "seq"],
        forward,
    )
    expected = {}
    for key, ts, event in events:
        rows = sorted(
            (row for row in observations if row[0] == key), reverse=not forward
        )
        eligible = (
            seq
            for _, obs_ts, seq in rows
            if (obs_ts >= ts if forward else obs_ts <= ts)
        )
        expected[event] = next(eligible, None)
    assert dict(joined.select("event", "observation.seq").collect()) == expected


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20kb")
    facts = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 9 > 0, 0, id) key", "hash(id) value"
    )
    lookup = (
        session.range(60_000)
        .groupBy(F.expr("id AS key"))
        .agg(F.max("id").alias("weight"))
    )

    def get_aggregation_plan(joined):
        return final_plan(joined.groupBy("key").agg(F.expr("sum(value + weight)")))

    assert "skew=true" not in get_aggregation_plan(facts.join(lookup, "key"))
    assert "skew=true" in get_aggregation_plan(skew_safe_join(facts, lookup, ["key"]))


def test_tiled_cross_join_produces_all_pairs_across_partitions(spark):
    joined = tiled_cross_join(
        *(spark.range(0, 70, 1, 1).toDF(name).distinct() for name in "ab")
    )
    rows = collect_rows(joined.withColumn("task", F.spark_partition_id()))
    assert sorted((row["a"], row["b"]) for row in rows) == list(
        product(range(70), range(70))
    )
    assert max(map(len, grouped(rows, "task").values())) < 0.6 * len(rows)


def test_fuzzy_join_matches_brute_force(spread_spark):
    def is_within_one_edit(left, right):
        if not left or not right:
            return len(left + right) <= 1
        if left[0] == right[0]:
            return is_within_one_edit(left[1:], right[1:])
        return left[1:] in (right, right[1:]) or left == right[1:]

    rng = random.Random(5)
    queries, names = (
        {"".join(rng.choices("a_.😀", k=rng.randrange(1, 7))) for _ in range(120)}
        for _ in range(2)
    )
    pairs = fuzzy_join_names(
        spread_spark.createDataFrame(list(zip(queries)), "needle string"),
        "needle",
        spread_spark.createDataFrame(list(zip(names)), "name string"),
        "name",
    )
    expected = [
        (
            query,
            name,
            "exact" if query == name else "partial" if query in name else "one_edit",
        )
        for query, name in product(queries, names)
        if query in name or is_within_one_edit(query, name)
    ]
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)


def test_fuzzy_join_finds_substring_at_end_of_long_name(spark):
    queries = spark.createDataFrame([("anavel",)], "needle string")
    names = spark.createDataFrame(
        [("x" * 20_000 + "anavel",), ("y" * 20_000,)], "name string"
    )
    pairs = fuzzy_join_names(queries, "needle", names, "name")
    assert pairs.select("needle", "match_kind").collect() == [("anavel", "partial")]


def test_fuzzy_join_handles_long_names_on_both_sides(spark):
    long_name = "".join(random.Random(9).choices("abc😀", k=60_000))
    variants = {
        long_name: "exact",
        f"{long_name[:30_000]}{long_name}x": "partial",
        f"{long_name[:777]}x{long_name[778:]}": "one_edit",
        f"{long_name[:777]}x{long_name[777:]}": "one_edit",
        long_name[:-1]: "one_edit",
        f"{long_name[:777]}xx{long_name[779:]}": None,
    }
    queries = spark.createDataFrame([(long_name,)], "needle string")
    names = spark.createDataFrame(list(zip(variants)), "name string")
    matches = dict(
        fuzzy_join_names(queries, "needle", names, "name").drop("needle").collect()
    )
    assert [matches.get(name) for name in variants] == list(variants.values())


@pytest.mark.parametrize("hub_edges", [1_000, 2])
def test_page_rank_is_unaffected_by_hub_splitting(spread_spark, hub_edges):
    edges, scores = [(0, 1), (0, 2), (0, 3), (1, 0), (2, 1), (4, 0)], [0.2] * 5
    degrees = [sum(source == node for source, _ in edges) for node in range(5)]
    for _ in range(9):
        contribs = [
            sum(scores[a] / degrees[a] for a, b in edges if b == node)
            for node in range(5)
        ]
        scores = [0.03 + 0.85 * (contrib + scores[3] / 5) for contrib in contribs]
    ranked = graph.page_rank(
        make_edges_df(spread_spark, edges), "1", 9, 0.85, hub_edges
    )
    assert [score for _, score in sorted(ranked.collect())] == pytest.approx(scores)


def test_iteration_stager_retains_only_latest_states(spark):
    stager, state, files = IterationStager(keep=2), spark.range(3), []
    for _ in range(4):
        state = stager.staged(state.selectExpr("id + 1 AS id"))
        files.append(HadoopPath(spark, state.inputFiles()[0]))
    assert [file.exists() for file in files] == [False, False, True, True]
    assert sorted(row.id for row in state.collect()) == [4, 5, 6]


def test_connected_components_of_long_random_chain_and_star(spark):
    chain = list(range(600))
    random.Random(6).shuffle(chain)
    star = [(2_000, leaf) for leaf in range(1_000, 1_300)]
    edges = make_edges_df(spark, [*zip(chain, chain[1:]), *star, *star, (5_000, 5_000)])
    expected = dict.fromkeys(range(1, 600), 0) | dict.fromkeys(
        [*range(1_001, 1_300), 2_000], 1_000
    )
    assert sorted(graph.connected_components(edges).collect()) == sorted(
        expected.items()
    )


def test_shortest_hops_follows_edge_direction_and_breaks_ties_by_smallest_origin(spark):
    path = [(node, node + 1) for node in range(3, 18)]
    edges = make_edges_df(
        spark, [(2, 3), (1, 3), (2, 20), (12, 3), (18, 9), (30, 1), *path]
    )
    origins = spark.createDataFrame([(1,), (2,)], "node bigint")
    actual = {
        node: tuple(rest)
        for node, *rest in graph.shortest_hops(edges, origins).collect()
    }
    expected_on_path = {node: (node - 2, 1) for node in range(3, 19)}
    assert actual == {1: (0, 1), 2: (0, 2), 20: (1, 2)} | expected_on_path


def test_detects_loosely_connected_cliques_as_communities(spark):
    cliques = [range(start, start + 8) for start in (0, 10, 20)]
    clique_edges = [pair for clique in cliques for pair in product(clique, clique)]
    members = graph.detect_communities(
        make_edges_df(spark, [*clique_edges, (0, 10), (11, 20)])
    )
    actual = (
        [row["node"] for row in rows]
        for rows in grouped(collect_rows(members), "label").values()
    )
    assert sorted(map(sorted, actual)) == [list(clique) for clique in cliques]
