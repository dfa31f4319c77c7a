"""The scheduled route network: fewest legs between airports and airport importance.

Edges run from departure to arrival airport of scheduled flights whose two
keys are non-NULL, differ and exist in ``dim_airport``.  The network is
bounded by the number of airports, not by flight volume, but every step still
runs as DataFrame joins and aggregations, with intermediate results stored to
cut lineage between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables

DAMPING = 0.85
TOLERANCE = 1e-11
CHECK_EVERY = 10
MAX_ROUNDS = 10_000


def route_edges(dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """(src, dst, weight): directed airport pairs with the number of scheduled flight rows."""
    known = dim_airport.where(F.col("airport_key").isNotNull()).select("airport_key").distinct()
    dep = broadcast_if_small(known.withColumnRenamed("airport_key", "k_dep"))
    arr = broadcast_if_small(known.withColumnRenamed("airport_key", "k_arr"))
    legs = dim_flight.where(
        F.col("departure_airport_key").isNotNull() & F.col("arrival_airport_key").isNotNull()
        & (F.col("departure_airport_key") != F.col("arrival_airport_key")))
    legs = legs.join(dep, legs["departure_airport_key"] == dep["k_dep"], "left_semi")
    legs = legs.join(arr, legs["arrival_airport_key"] == arr["k_arr"], "left_semi")
    return legs.groupBy(F.col("departure_airport_key").alias("src"), F.col("arrival_airport_key").alias("dst")).agg(
        F.count(F.lit(1)).cast("bigint").alias("weight"))


# ---------------------------------------------------------------- fewest legs

def route_network_hops(store: TableStore, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Breadth-first search from every airport at once; one round per extra leg.

    Each round extends only the pairs first reached in the round before, drops
    pairs already reached, and appends the new ones to the stored result, so a
    round writes its new pairs only.
    """
    edges = store.replace("network.edges", route_edges(dim_flight, dim_airport).drop("weight"))
    step = broadcast_if_small(edges.select(F.col("src").alias("via"), F.col("dst").alias("next")))
    frontier = store.replace("network.reached", edges.select(
        F.col("src").alias("origin_airport_key"), F.col("dst").alias("destination_airport_key"),
        F.lit(1).alias("hops")))
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        candidates = frontier.join(step, frontier["destination_airport_key"] == step["via"]).select(
            "origin_airport_key", F.col("next").alias("destination_airport_key")).where(
            F.col("origin_airport_key") != F.col("destination_airport_key")).distinct()
        reached = store.read("network.reached").select("origin_airport_key", "destination_airport_key")
        new = candidates.join(reached, ["origin_airport_key", "destination_airport_key"], "left_anti")
        frontier = store.replace("network.frontier", new.withColumn("hops", F.lit(hops)))
        store.append("network.reached", frontier)
    return store.read("network.reached").select(
        "origin_airport_key", "destination_airport_key", F.col("hops").cast("int"))


# ---------------------------------------------------------------- PageRank

def airport_pagerank(store: TableStore, dim_flight: DataFrame, dim_airport: DataFrame,
                     damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Weighted PageRank to its fixed point; nodes without out-edges spread their rank evenly.

    With the teleport and the dangling-node spread both uniform, the ranks are
    the normalised solution of ``x = (1 - d) / N + d * M x`` in which dangling
    rank simply leaks away, so a round needs no global sum.  Each round reads
    the previous ranks once: every node emits its own value and its shares to
    its out-neighbours, one aggregation collects both, and a join with the
    static node table restores the out-links.  Plans therefore grow linearly,
    and every ``CHECK_EVERY`` rounds the ranks are stored (cutting lineage) and
    the summed change of the last round is checked against ``tolerance``.
    """
    edges = store.replace("pagerank.edges", route_edges(dim_flight, dim_airport))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = edges.join(out_w, "src").select("src", F.struct(
        F.col("dst"), (F.col("weight") / F.col("out_weight")).alias("share")).alias("link"))
    out_links = shares.groupBy("src").agg(F.collect_list("link").alias("out_links"))
    all_nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = store.replace("pagerank.nodes", all_nodes.join(
        out_links, all_nodes["node"] == out_links["src"], "left").select(
        "node", F.coalesce("out_links", F.array().cast("array<struct<dst:bigint,share:double>>")).alias("out_links")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("bigint").alias("airport_key"), F.lit(0.0).alias("rank"))
    links = broadcast_if_small(nodes.withColumnRenamed("node", "l_node"))
    x = store.replace("pagerank.ranks", nodes.select("node", F.lit(1.0 / n).alias("x"), F.lit(1.0).alias("delta")))
    for round_no in range(1, MAX_ROUNDS + 1):
        with_links = x.join(links, x["node"] == links["l_node"])
        emitted = with_links.select(F.explode(F.concat(
            F.array(F.struct(F.col("node").alias("k"), F.col("x").alias("own"), F.lit(0.0).alias("inc"))),
            F.transform("out_links", lambda link: F.struct(
                link["dst"].alias("k"), F.lit(0.0).alias("own"), (F.col("x") * link["share"]).alias("inc"))),
        )).alias("e"))
        summed = emitted.groupBy(F.col("e.k").alias("node")).agg(
            F.sum("e.own").alias("old"), F.sum("e.inc").alias("incoming"))
        new_x = F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("incoming")
        x = summed.select("node", new_x.alias("x"), F.abs(new_x - F.col("old")).alias("delta"))
        if round_no % CHECK_EVERY == 0:
            x = store.replace("pagerank.ranks", x)
            if x.agg(F.sum("delta")).first()[0] < tolerance:
                break
    else:
        raise RuntimeError("PageRank did not converge")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").cast("bigint").alias("airport_key"), (F.col("x") / F.lit(total)).alias("rank"))


# ---------------------------------------------------------------- runners over a table folder

def run_route_network_hops(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return route_network_hops(TableStore(spark, fresh_run_root(spark, "route_network_hops")), t.dim_flight,
                              t.dim_airport)


def run_airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return airport_pagerank(TableStore(spark, fresh_run_root(spark, "airport_pagerank")), t.dim_flight,
                            t.dim_airport)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

ROUTE_NETWORK_HOPS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT d.departure_airport_key AS src, d.arrival_airport_key AS dst
    FROM dim_flight d
    WHERE d.departure_airport_key IS NOT NULL AND d.arrival_airport_key IS NOT NULL
      AND d.departure_airport_key <> d.arrival_airport_key
      AND d.departure_airport_key IN (SELECT airport_key FROM dim_airport)
      AND d.arrival_airport_key IN (SELECT airport_key FROM dim_airport)),
bfs(origin, dest, hops) USING KEY (origin, dest) AS (
    SELECT src, dst, 1 FROM edges
    UNION
    SELECT b.origin, e.dst, b.hops + 1
    FROM bfs b JOIN edges e ON b.dest = e.src
    LEFT JOIN recurring.bfs seen ON seen.origin = b.origin AND seen.dest = e.dst
    WHERE e.dst <> b.origin AND seen.origin IS NULL)
SELECT origin AS origin_airport_key, dest AS destination_airport_key, CAST(MIN(hops) AS INTEGER) AS hops
FROM bfs GROUP BY 1, 2
"""


# ---------------------------------------------------------------- connectivity

def airport_connectivity(dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Per airport on the scheduled network: distinct destinations and origins, departures and arrivals.

    Uses the same edges as the other network reports (known, different, non-NULL
    airports); departures and arrivals count scheduled flight rows.
    """
    edges = route_edges(dim_flight, dim_airport)
    out = edges.groupBy(F.col("src").alias("airport_key")).agg(
        F.count(F.lit(1)).alias("destinations"), F.sum("weight").alias("scheduled_departures"))
    inc = edges.groupBy(F.col("dst").alias("airport_key")).agg(
        F.count(F.lit(1)).alias("origins"), F.sum("weight").alias("scheduled_arrivals"))
    both = out.join(inc, "airport_key", "full_outer")
    return both.select(
        F.col("airport_key").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("destinations", "origins", "scheduled_departures", "scheduled_arrivals")],
    )


def run_airport_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return airport_connectivity(t.dim_flight, t.dim_airport)


AIRPORT_CONNECTIVITY_SQL = """
WITH legs AS (
    SELECT d.departure_airport_key AS src, d.arrival_airport_key AS dst
    FROM dim_flight d
    WHERE d.departure_airport_key IS NOT NULL AND d.arrival_airport_key IS NOT NULL
      AND d.departure_airport_key <> d.arrival_airport_key
      AND d.departure_airport_key IN (SELECT airport_key FROM dim_airport)
      AND d.arrival_airport_key IN (SELECT airport_key FROM dim_airport)),
o AS (SELECT src AS k, COUNT(DISTINCT dst) AS destinations, COUNT(*) AS scheduled_departures FROM legs GROUP BY 1),
i AS (SELECT dst AS k, COUNT(DISTINCT src) AS origins, COUNT(*) AS scheduled_arrivals FROM legs GROUP BY 1)
SELECT COALESCE(o.k, i.k) AS airport_key, COALESCE(destinations, 0) AS destinations, COALESCE(origins, 0) AS origins,
       COALESCE(scheduled_departures, 0) AS scheduled_departures, COALESCE(scheduled_arrivals, 0) AS scheduled_arrivals
FROM o FULL OUTER JOIN i ON o.k = i.k
"""
