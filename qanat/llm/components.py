"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from qanat.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node that it can reach.

    Two steps alternate until the links no longer change. Each first finds the
    smallest neighbour of every node, itself included. Then the larger neighbours of
    each node, or in the second step the smaller ones and the node itself, link to
    that smallest one instead. The graph shrinks to one star for each component, in
    about log n rounds. A round only takes minima, which combine before they are
    shuffled, and joins; its links are written to the shared folder, which cuts the
    lineage. Returns (node, component) for every node with a smaller one in reach.
    """
    spark = links.sparkSession
    work = work_dir(spark, "components")
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, n_round = None, 0
    while True:
        for large in (True, False):
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
            smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            joined = both.join(smallest, "a")
            if large:
                links = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            else:
                links = (joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .unionByName(smallest.select("a", F.col("m").alias("b"))))
            links = links.distinct()
        n_round += 1
        path, seen = f"{work}/round-{n_round:03d}", Observation(f"components-{n_round}")
        (links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark"))
         .write.parquet(path))
        links = spark.read.schema("a long, b long").parquet(path)
        now = (seen.get["n"], seen.get["mark"])
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
