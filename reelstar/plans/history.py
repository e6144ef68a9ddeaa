"""Every version of every person, with the deliveries between which it was valid.

The history is a written table.  A delivery closes the valid versions of its
people that it does not hold again and opens those that are new; people whom it
does not name stay as they are.  Applying a delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstar.operators import lookup
from reelstar.plans.star import dim_person
from reelstar.schemas import DIM_PERSON

KEY = "person_id"
_COLUMNS = DIM_PERSON.column_names


def apply_delivery(history: DataFrame, person: DataFrame, number: int) -> DataFrame:
    """The history after delivery ``number`` of loaded people, which are compared as whole rows.

    NULL equals NULL.  A version that comes back after it was closed is a new row.
    """
    delivered = dim_person(person).distinct()
    ids = lookup(delivered.select(F.col(KEY).alias("_id")).distinct())
    touched = F.col("last_delivery").isNull() & F.col(KEY).eqNullSafe(F.col("_id"))
    before = history.join(ids, touched, "left_semi").select(*_COLUMNS, "first_delivery", F.lit(False).alias("_held"))
    now = delivered.select(*_COLUMNS, F.lit(number).alias("first_delivery"), F.lit(True).alias("_held"))
    versions = before.unionByName(now).groupBy(*_COLUMNS).agg(F.min("first_delivery").alias("first_delivery"), F.max("_held").alias("_held"))
    last = F.when(~F.col("_held"), F.lit(number - 1)).alias("last_delivery")
    return history.join(ids, touched, "left_anti").unionByName(versions.select(*_COLUMNS, "first_delivery", last))


def write_history(spark: SparkSession, deliveries: list[DataFrame], folder: str) -> DataFrame:
    """Write the history after each delivery of loaded people, and return the last one."""
    schema = ", ".join(f"{c.name} {c.type}" for c in DIM_PERSON.columns) + ", first_delivery int, last_delivery int"
    history = spark.createDataFrame([], schema)
    for number, person in enumerate(deliveries, 1):
        apply_delivery(history, person, number).write.parquet(f"{folder}/delivery-{number}")
        history = spark.read.schema(schema).parquet(f"{folder}/delivery-{number}")
    return history


def people_after(history: DataFrame, delivery: int) -> DataFrame:
    """The distinct rows of ``dim_person`` as they stood after a delivery."""
    ended = F.col("last_delivery") < delivery
    return history.where((F.col("first_delivery") <= delivery) & ~F.coalesce(ended, F.lit(False))).select(*_COLUMNS)
