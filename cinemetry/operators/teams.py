"""Neighbour aggregation over a graph in which two nodes are adjacent if they share a team.

Small teams are stored as pairwise edges, with a bounded number of edges per member. Large teams
would produce a quadratic number of edges, so they are aggregated by membership group instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cinemetry.operators.joins import lookup_join, salted_join
from cinemetry.operators.skew import HotKeys, find_hot_keys
from cinemetry.session import create_iteration_session
from cinemetry.sources.scratch import MaterializedRows, materialize, stash

MAX_ENUMERATED_TEAM_SIZE = 128


@dataclass(frozen=True)
class _Joinable:
    """Materialized rows joined on ``key`` in every iteration. Hot keys are detected once and reused."""

    rows: DataFrame
    key: str
    hot: HotKeys | None

    @classmethod
    def of(
        cls,
        materialized: MaterializedRows,
        spark: SparkSession,
        key: str,
        *other_cols: str
    ) -> "_Joinable":
        df = materialized.rows_in(spark).select(key, *other_cols)
        return cls(df, key, find_hot_keys(df, [key], row_count=materialized.row_count))

    def join(self, lookup: DataFrame) -> DataFrame:
        return salted_join(self.rows, lookup.hint("shuffle_hash"), [self.key], self.hot)


@dataclass(frozen=True)
class _MembershipGroups:
    """Adjacency within large teams, represented without enumerating node pairs.

    A membership group (``circle``) is the set of nodes that belong to exactly the same large teams. Its
    neighbourhood is the union of those teams. Each group contributes to one bucket (``pot``) per
    intersection of its teams, then sums those buckets with alternating signs. By inclusion-exclusion,
    this counts every neighbour once. ``paid`` maps groups to the buckets they contribute to, and
    ``drawn`` maps them to the buckets they read.

    A hub is a group with too many teams to enumerate the intersections. Instead, a hub and each group
    that shares a team with it read each other's per-group bucket.
    """

    members: _Joinable
    paid: DataFrame
    drawn: _Joinable

    def reach(self, shares: DataFrame) -> DataFrame:
        """Compute ``reached_nodes`` and ``reached_share`` over each node's large teams, including the node itself."""
        group_totals = (
            shares.join(self.members.rows, "node")
            .groupBy("circle")
            .agg(count("*").alias("nodes"), F.sum("share").alias("share"))
        )
        bucket_totals = (
            self.paid.join(group_totals, "circle")
            .groupBy("pot")
            .agg(F.sum("nodes").alias("nodes"), F.sum("share").alias("share"))
        )
        neighbourhood_totals = (
            self.drawn.join(bucket_totals)
            .groupBy("circle")
            .agg(
                expr("sum(sign * nodes) AS reached_nodes"),
                expr("sum(sign * share) AS reached_share"),
            )
        )
        return self.members.join(neighbourhood_totals).drop("circle")


@dataclass(frozen=True)
class TeamNetwork:
    """A graph that stores small teams as edges and large teams as membership groups.

    Every node also has a self-loop that carries its own share. This limits ``gather`` to one join
    and one aggregation, and allows chained calls without branching the query plan. The graph's
    DataFrames belong to a session from ``create_iteration_session``.
    """

    _links: _Joinable
    _circles: _MembershipGroups | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        members_col: str,
        largest_listed_team: int = MAX_ENUMERATED_TEAM_SIZE,
    ) -> "TeamNetwork":
        """Build the graph from the teams in the array column ``members_col``, excluding single-member teams.

        ``largest_listed_team`` limits both the size of a small team and the number of buckets a group contributes to.
        """
        is_large = F.size("members") > largest_listed_team
        teams = (
            df.select(sort_array(members_col).alias("members"))
            .where(F.size("members") > 1)
            .distinct()
        )
        edges = stash(_links(teams, is_large), has_large_teams=bool_or("in_large_team"))
        if not edges.observed["has_large_teams"]:
            spark = create_iteration_session(df.sparkSession, edges.row_count)
            return cls(_Joinable.of(edges, spark, "node", "partner"), None)

        node_groups, hub_pairs = _circles(
            teams.where(is_large), most_teams=largest_listed_team.bit_length() - 1
        )
        bucket_writes = stash(_build_signed_buckets(node_groups.rows))
        bucket_reads = stash(
            bucket_writes.rows.where("sign != 0").union(
                hub_pairs.select("circle", "other", lit(1))
            )
        )
        self_loops = node_groups.rows.select("node", "node")
        edges = stash(
            _filter_uncovered_edges(edges.rows, node_groups.rows, hub_pairs).union(
                self_loops
            )
        )
        spark = create_iteration_session(
            df.sparkSession, edges.row_count + bucket_reads.row_count
        )
        groups = _MembershipGroups(
            _Joinable.of(node_groups, spark, "circle", "node"),
            bucket_writes.rows_in(spark),
            _Joinable.of(bucket_reads, spark, "pot", "circle", "sign"),
        )
        return cls(_Joinable.of(edges, spark, "node", "partner"), groups)

    def nodes(self) -> DataFrame:
        """Return each ``node`` that has at least one neighbour."""
        return self._links.rows.where("node = partner").select("node")

    def gather(self, shares: DataFrame) -> DataFrame:
        """Return each ``node`` with its ``share``, ``partner_count`` and sum of neighbour shares (``incoming``)."""
        if self._circles is None:
            return self._gather_over_links(shares)
        shares = materialize(shares)
        combined_cols = {
            "partner_count": col("partner_count")
            + coalesce(col("reached_nodes") - 1, lit(0)),
            "incoming": col("incoming")
            + coalesce(col("reached_share") - col("share"), lit(0.0)),
        }
        edge_totals = self._gather_over_links(shares)
        return (
            edge_totals.join(self._circles.reach(shares), "node", "left")
            .withColumns(combined_cols)
            .select(edge_totals.columns)
        )

    def _gather_over_links(self, shares: DataFrame) -> DataFrame:
        return (
            self._links.join(shares)
            .selectExpr("partner AS node", "node = partner AS is_own", "share")
            .groupBy("node")
            .agg(
                expr("sum(if(is_own, share, 0)) AS share"),
                expr("count_if(NOT is_own) AS partner_count"),
                expr("sum(if(is_own, 0, share)) AS incoming"),
            )
        )


def _links(teams: DataFrame, is_large: Column) -> DataFrame:
    """Build a self-loop for each node, plus edges to the other members of its small teams."""
    neighbours = when(is_large, array("node")).otherwise(col("members"))
    return (
        teams.select("members", explode("members").alias("node"))
        .select(
            "node",
            is_large.alias("in_large_team"),
            explode(neighbours).alias("partner"),
        )
        .groupBy("node", "partner")
        .agg(bool_or("in_large_team").alias("in_large_team"))
    )


def _circles(teams: DataFrame, most_teams: int) -> tuple[MaterializedRows, DataFrame]:
    """Return the group (``circle``) of each ``node`` in the large ``teams``, and the hub-group pairs sharing a team.

    If a node has more than ``most_teams`` teams, its group is a hub and its ``teams`` array is empty.
    Pairs are returned as ``circle`` and ``other``, in both directions.
    """
    memberships = materialize(
        teams.withColumn("team", xxhash64("members")).select(
            "team", explode("members").alias("node")
        )
    )
    nodes = memberships.groupBy("node").agg(
        bit_xor("team").alias("circle"), (count("*") > most_teams).alias("is_hub")
    )
    memberships = lookup_join(memberships, nodes, ["node"])
    team_ids = sort_array(collect_list(when(~col("is_hub"), col("team"))))
    node_groups = stash(
        memberships.groupBy("node", "circle").agg(team_ids.alias("teams"))
    )

    hubs = (
        memberships.where("is_hub")
        .select("team", col("circle").alias("other"))
        .distinct()
    )
    pairs = lookup_join(memberships.select("team", "circle").distinct(), hubs, ["team"])
    return node_groups, materialize(
        pairs.select("circle", "other")
        .union(pairs.select("other", "circle"))
        .distinct()
    )


def _build_signed_buckets(node_groups: DataFrame) -> DataFrame:
    """Return each group's buckets (``pot``) with their inclusion-exclusion ``sign``, or 0 for its own bucket."""

    def extend_subsets(acc: Column, team: Column) -> Column:
        return concat(acc, transform(acc, lambda subset: array_append(subset, team)))

    subsets = aggregate(
        "teams", array(array()).cast("array<array<long>>"), extend_subsets
    )
    intersections = (
        node_groups.select("circle", "teams")
        .distinct()
        .select("circle", explode(subsets).alias("overlap"))
    )
    size = F.size("overlap")
    return intersections.select(
        "circle",
        when(size == 0, col("circle")).otherwise(xxhash64("overlap")).alias("pot"),
        when(size == 0, 0).when(size % 2 == 1, 1).otherwise(-1).alias("sign"),
    )


def _filter_uncovered_edges(
    edges: DataFrame, node_groups: DataFrame, hub_pairs: DataFrame
) -> DataFrame:
    """Return the edges whose endpoints do not share a large team."""
    joined = lookup_join(edges, node_groups, ["node"], "left")
    joined = lookup_join(
        joined, node_groups.toDF("partner", "other", "other_teams"), ["partner"], "left"
    )
    non_overlapping = joined.where("arrays_overlap(teams, other_teams) IS NOT TRUE")
    return lookup_join(non_overlapping, hub_pairs, ["circle", "other"], "anti").select(
        "node", "partner"
    )
