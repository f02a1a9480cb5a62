"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns ``source`` and ``target``. No step collects a node's neighbours, so
high-degree nodes (hubs) are safe. State is staged on shared storage every few steps.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import IterationStager, RowCounter, staged

# Steps that run as one job share a single shuffle of the edges.
STEPS_PER_JOB = 7
# A node with more outgoing edges than this is split over several tasks.
HUB_EDGE_THRESHOLD = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node that it is connected to.

    The smallest nodes themselves get no row. Uses the alternating large-star and small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which flattens
    even long chains in a number of steps logarithmic in their length.
    """
    links_df = edges_df.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS neighbour"
    )
    stager = IterationStager()
    links_df = stager.staged(links_df.distinct())
    while not _is_star_forest(links_df):
        links_df = stager.staged(_small_star(_large_star(links_df)))
    return links_df.toDF("node", "component")


def page_rank(
    edges_df: DataFrame,
    weight_col: str,
    iterations: int,
    damping: float,
    hub_threshold: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Dangling nodes distribute their score over all nodes. Each iteration gives every node the same
    teleport mass, which then propagates along the edges. The scores are therefore a weighted sum of
    the distributions reached by one unit per node after 0, 1, 2... steps (the ``wave_`` columns).
    The weights are derived afterwards from the column totals, so no step has to wait for a total.
    """
    endpoints_df = edges_df.selectExpr(
        f"stack(2, source, double({weight_col}), target, NULL) AS (node, outgoing)"
    )
    graph_metrics = Observation()
    nodes_df = staged(
        endpoints_df.groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.count("outgoing").alias("edges"))
        .observe(
            graph_metrics,
            F.expr("count(*) AS nodes"),
            F.expr(f"count_if(edges > {hub_threshold}) AS hubs"),
        )
    )
    # A self-loop with a null share carries a node's earlier results forward to the next step.
    transitions_df = staged(
        skew_safe_join(edges_df.withColumnRenamed("source", "node"), nodes_df, ["node"])
        .selectExpr("node", "target", f"{damping}d * {weight_col} / outgoing AS share")
        .union(nodes_df.selectExpr("node", "node", "NULL"))
    )
    # A plain join reuses the previous step's partitioning, but cannot split a hub.
    join_fn = skew_safe_join if graph_metrics.get["hubs"] else DataFrame.join
    initial_df = nodes_df.selectExpr("node", "1d AS wave_0")
    batches, step_totals = [(initial_df, {"wave_0": 0})], []
    for completed_steps in range(0, iterations, STEPS_PER_JOB):
        state_df, step_by_column = initial_df, {}
        for step in range(1, min(STEPS_PER_JOB, iterations - completed_steps) + 1):
            agg_exprs = [
                f"sum(IF(share IS NULL, {column}, NULL)) AS {column}"
                for column in step_by_column
            ]
            agg_exprs.append(
                f"coalesce(sum(wave_{step - 1} * share), 0d) AS wave_{step}"
            )
            by_target = join_fn(transitions_df, state_df, ["node"]).groupBy(
                F.expr("target AS node")
            )
            state_df, step_by_column[f"wave_{step}"] = (
                by_target.agg(*map(F.expr, agg_exprs)),
                completed_steps + step,
            )
        step_metrics = Observation()
        state_df = staged(
            state_df.observe(
                step_metrics,
                *(F.sum(column).alias(column) for column in step_by_column),
            )
        )
        batches.append((state_df, step_by_column))
        step_totals += [step_metrics.get[column] or 0.0 for column in step_by_column]
        initial_df = state_df.selectExpr(
            "node", f"wave_{len(step_by_column)} AS wave_0"
        )

    teleport_masses: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * total for mass, total in zip(teleport_masses, step_totals)
        )
        teleport_masses.insert(
            0, (1 - propagated_mass) / max(graph_metrics.get["nodes"], 1)
        )

    def compute_partial_scores(
        batch_df: DataFrame, step_by_column: dict[str, int]
    ) -> DataFrame:
        terms = (
            f"{teleport_masses[step_index]}d * {column}"
            for column, step_index in step_by_column.items()
        )
        return batch_df.selectExpr("node", f"{' + '.join(terms)} AS score")

    partial_scores_df = union_all(compute_partial_scores(*batch) for batch in batches)
    return partial_scores_df.groupBy("node").agg(F.sum("score").alias("score"))


def shortest_hops(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    ``origins_df`` lists the origins in its ``node`` column. Ties go to the smallest origin.
    """
    # A zero-length self-loop retains each visited node. Only frontier nodes also follow edges.
    nodes_df = edges_df.select("target").union(origins_df.select("node")).distinct()
    self_loops_df = nodes_df.selectExpr("target AS node", "target", "0 AS length")
    stager = IterationStager()
    transitions_df = stager.staged(
        self_loops_df.union(edges_df.selectExpr("source", "target", "1"))
    )
    visited_df = origins_df.selectExpr(
        "node", "0 AS hops", "node AS origin", "true AS is_new"
    )
    candidate_path = F.expr(
        "struct(hops + length AS hops, origin, length > 0 AS is_new)"
    )
    settled_dfs = []
    while True:
        for _ in range(STEPS_PER_JOB):
            visited_df = (
                skew_safe_join(transitions_df, visited_df, ["node"])
                .filter("is_new OR length = 0")
                .groupBy("target")
                .agg(F.min(candidate_path).alias("nearest"))
                .selectExpr("target AS node", "nearest.*")
            )
        frontier_counter = RowCounter(visited_df, F.col("is_new"))
        visited_df = staged(frontier_counter.rows)
        settled_dfs.append(visited_df.filter("NOT is_new"))
        if not frontier_counter.total:
            return union_all(settled_dfs).drop("is_new")
        # Prune edges into settled nodes, so a few long paths don't cause repeated full edge scans.
        settled_targets_df = settled_dfs[-1].selectExpr("node AS target")
        transitions_df = stager.staged(
            skew_safe_join(transitions_df, settled_targets_df, ["target"], "left_anti")
        )
        visited_df = visited_df.filter("is_new")


def detect_communities(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected graph with its ``degree`` and community ``label``.

    Implements the local moving phase of the Louvain method (Blondel et al., 2008): in each
    iteration a node joins the neighbouring community with the highest modularity gain. Updates are
    synchronous, so each iteration skips a quarter of the nodes, chosen by hash, to keep neighbours
    from swapping communities forever. Stops when four more iterations no longer improve modularity.
    """
    bidirectional_sql = "stack(2, source, target, target, source) AS (node, chooser)"
    links_df = staged(
        edges_df.filter("source != target").selectExpr(bidirectional_sql).distinct()
    )
    total_degree = links_df.count()
    degrees_df = links_df.groupBy("chooser").agg(F.count("*").alias("chooser_degree"))
    self_loops_df = degrees_df.selectExpr("*", "chooser AS node")
    candidates_df = staged(
        skew_safe_join(links_df, degrees_df, ["chooser"]).unionByName(self_loops_df)
    )
    membership_df = candidates_df.filter("node = chooser").selectExpr(
        "node", "chooser_degree AS degree", "node AS label"
    )
    stager = IterationStager(keep=3)
    best_membership_df = membership_df
    best_modularity = -(total_degree**2)
    for iteration in count(1):
        active_candidates_df = candidates_df.filter(
            f"node = chooser OR pmod(xxhash64(chooser, '{iteration}'), 4) != 0"
        )
        membership_df = _select_best_communities(
            membership_df, active_candidates_df, total_degree
        )
        if iteration % 2 == 0:
            membership_df = stager.staged(membership_df)
        if iteration % 4 == 0:
            modularity = _compute_scaled_modularity(
                membership_df, links_df, total_degree
            )
            if modularity <= best_modularity:
                return best_membership_df
            best_membership_df = membership_df
            best_modularity = modularity


def _compute_scaled_modularity(
    membership_df: DataFrame, links_df: DataFrame, total_degree: int
) -> int:
    """Return modularity times ``total_degree`` squared, an integer unaffected by summation order."""
    own_labels_df = membership_df.selectExpr("node AS chooser", "label AS own")
    labelled_links_df = skew_safe_join(
        skew_safe_join(links_df, membership_df, ["node"]), own_labels_df, ["chooser"]
    )
    volumes_df = membership_df.groupBy("label").agg(
        F.sum("degree").cast("decimal(18)").alias("volume")
    )
    terms_df = volumes_df.selectExpr("-sum(volume * volume)").union(
        labelled_links_df.selectExpr(
            f"CAST(count_if(label = own) AS decimal(18)) * {total_degree}"
        )
    )
    return sum(int(term or 0) for (term,) in terms_df.collect())


def _select_best_communities(
    membership_df: DataFrame, candidates_df: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each ``chooser`` the candidate community with the highest gain, possibly its own."""
    volumes_df = membership_df.groupBy("label").agg(F.expr("sum(degree) AS volume"))
    candidate_stats_df = (
        skew_safe_join(
            candidates_df,
            skew_safe_join(membership_df, volumes_df, ["label"]),
            ["node"],
        )
        .groupBy("chooser", "chooser_degree", "label", "volume")
        .agg(
            F.expr("count_if(node != chooser) AS ties"),
            F.expr("any(node = chooser) AS is_own"),
        )
        .withColumnsRenamed({"chooser": "node", "chooser_degree": "degree"})
    )
    # Nearly equal gains count as a tie that all nodes break the same way, to speed up convergence.
    gain_sql = f"ceil(4 * (ties - degree * ((volume - IF(is_own, degree, 0)) / {total_degree})))"
    best_label = F.expr(
        f"max(struct({gain_sql}, xxhash64(label), label)).label AS label"
    )
    return candidate_stats_df.groupBy("node", "degree").agg(best_label)


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(links_df).withColumnRenamed(
        "node", "neighbour"
    )
    joined_df = skew_safe_join(links_df, min_neighbours_df, ["neighbour"], "left")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, neighbour) AS neighbour"
    ).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_safe_join(links_df, _get_min_neighbours(links_df), ["node"])
    return joined_df.selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _get_min_neighbours(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller one appears in no other link."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS is_tangled")
    )
    return flagged_df.filter("is_tangled").isEmpty()
