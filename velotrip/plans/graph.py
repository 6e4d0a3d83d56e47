"""The station-to-station trip graph.

Nodes are exact station names (text as written, NULL excluded); a trip
from a to b is an edge.  Trips are first aggregated to one row per distinct
(a, b) pair -- the hot station's tenth of all trips collapses inside each
task -- and every iteration then works on that edge table, never on trips.
The edge table is materialised once with ``checkpoint()`` in the session's
checkpoint folder, and so is the state of the iterations (every round for
the components, every few rounds for the ranks), so lineage (and the plan
Spark analyses) stays short however many rounds run, and a lost executor
recomputes from the last checkpoint rather than from the trips.

* ``station_components``: connected components of the undirected graph;
  each name is labelled with the smallest name of its component.  The
  number of rounds grows with the logarithm of the longest path.
* ``station_flow_rank``: PageRank with damping 0.85 over trip counts as
  weights; the rank of names with no outgoing trip is spread evenly over
  all names.  Power iteration until the largest relative change is below
  a tolerance.  The only single-partition step is a sum over the rank
  frame, which holds one row per station name.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.components import connected_components
from velotrip.session import BROADCAST_MAX_ROWS, ensure_checkpoint_dir


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _rank_side(df: DataFrame, nodes: int) -> DataFrame:
    """Broadcast the per-node frame when the node count is within bounds."""
    return F.broadcast(df) if nodes <= BROADCAST_MAX_ROWS else df


def trip_edges(rentals: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` with their trip count ``weight``."""
    return (
        rentals.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
        .groupBy(F.col("start_station").alias("src"), F.col("end_station").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def station_names(rentals: DataFrame) -> DataFrame:
    """Every non-NULL start or end station name, once."""
    names = F.array(F.col("start_station"), F.col("end_station"))
    return (
        rentals.select(F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def station_components(rentals: DataFrame) -> DataFrame:
    """One row per station name: ``component`` (the smallest name by code
    point in its connected component) and ``component_size``."""
    linked = trip_edges(rentals).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    alone = station_names(rentals).select(F.col("name").alias("a"), F.col("name").alias("b"))
    labels = connected_components(linked.unionByName(alone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("station_name"), "component", "component_size")


def station_flow_rank(
    rentals: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 5,
) -> DataFrame:
    """``flow_rank`` per station name: the stationary distribution of a
    walk that follows trips (weighted by count, round trips excluded) with
    probability ``damping`` and jumps to a uniformly random name otherwise;
    from a name with no outgoing trip it always jumps.  Ranks sum to 1.

    Power iteration on the rank vector.  Each name also gets a zero-weight
    loop, so every round's inflow frame lists every name; the rank held by
    names without outgoing trips is then one minus the total inflow, a sum
    over that frame.  A round therefore reads the previous ranks once (a
    broadcast join), and the error shrinks by the second eigenvalue of the
    walk per round, not merely by the damping factor.  Rounds are
    checkpointed every ``check_every`` rounds, when the largest relative
    change is compared with ``tolerance``.
    """
    edges = trip_edges(rentals).where(F.col("src") != F.col("dst"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    moves = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")
    )
    nodes = _materialise(
        moves.select(F.col("src").alias("name"))
        .unionByName(moves.select(F.col("dst").alias("name")))
        .distinct()
    )
    transitions = _materialise(
        moves.unionByName(
            nodes.select(F.col("name").alias("src"), F.col("name").alias("dst"), F.lit(0.0).alias("p"))
        )
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("name").alias("station_name"), F.lit(None).cast("double").alias("flow_rank"))
    everyone = Window.partitionBy()

    def step(ranks: DataFrame) -> DataFrame:
        side = _rank_side(ranks, n)
        inflow = (
            transitions.join(side, transitions["src"] == side["name"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        dangling = F.lit(1.0) - F.sum("inflow").over(everyone)
        return inflow.select(
            F.col("dst").alias("name"),
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.col("inflow") + dangling / F.lit(n))
            ).alias("rank"),
        )

    ranks = nodes.select("name", F.lit(1.0 / n).alias("rank"))
    for round_no in count(1):
        if round_no % check_every == 0:
            previous = _materialise(ranks)
            ranks = _materialise(step(previous))
            change = (
                ranks.join(previous.withColumnRenamed("rank", "old"), "name")
                .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
                .first()[0]
            )
            if change is None or change < tolerance:
                break
        else:
            ranks = step(ranks)
    return ranks.select(F.col("name").alias("station_name"), F.col("rank").alias("flow_rank"))


STATION_COMPONENTS_SQL = """
WITH RECURSIVE
names AS (
  SELECT start_station AS name FROM rentals WHERE start_station IS NOT NULL
  UNION SELECT end_station FROM rentals WHERE end_station IS NOT NULL),
edges AS (
  SELECT start_station AS a, end_station AS b FROM rentals
  WHERE start_station IS NOT NULL AND end_station IS NOT NULL
  UNION SELECT end_station, start_station FROM rentals
  WHERE start_station IS NOT NULL AND end_station IS NOT NULL),
reach(name, other) AS (
  SELECT name, name FROM names
  UNION SELECT r.name, e.b FROM reach r JOIN edges e ON r.other = e.a),
comp AS (SELECT name, MIN(other) AS component FROM reach GROUP BY name)
SELECT name AS station_name, component,
       COUNT(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""
