"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not
    matter.  Returns ``node`` and ``component``.  Two steps alternate until no
    link changes: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours.  Both keep the components, and the number of
    rounds grows with the logarithm of their size.  Links are written between
    rounds to the shared folder.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    both = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    both.write.parquet(f"{folder}/0")
    state, last = 0, None
    while True:
        edges = spark.read.parquet(f"{folder}/{state}")
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        last = mark
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        state += 1
        small.where("a <> b").distinct().write.parquet(f"{folder}/{state}")
