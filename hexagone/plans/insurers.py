"""The insurer dimension, rebuilt from the register and checked against the fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.plans.dimensions import dim_insurer
from hexagone.sources.lake import Lake

INSURER_TABLE = "dim_mutuelle"


def register_status(insurers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per insurer id of the dimension or the fact: its rows in each, and whether the register is sound.

    ``missing``: the fact names an insurer that the register lacks; ``conflict``: the
    register describes one insurer in several ways.
    """
    described = insurers.groupBy("id_mut").agg(F.count(F.lit(1)).alias("lignes"))
    named = fact.where("id_mutuelle is not null").groupBy(F.col("id_mutuelle").alias("id_mut")).agg(
        F.count(F.lit(1)).alias("evenements"))
    both = described.join(named, "id_mut", "full").na.fill(0, ["lignes", "evenements"])
    status = F.when(F.col("lignes") == 0, "missing").when(F.col("lignes") > 1, "conflict").otherwise("ok")
    return both.select("id_mut", "lignes", "evenements", status.alias("statut"))


def refresh_insurers(mutuelle: DataFrame, fact: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the insurer dimension and publish it unless an insurer is in conflict.

    Missing insurers don't prevent it.  A dimension in conflict stays unpublished, and the
    previous one readable.  Returns the status of every insurer.
    """
    run = lake.new_run()
    path = lake.write_version(INSURER_TABLE, dim_insurer(mutuelle), run)
    insurers = lake.spark.read.parquet(path)
    if insurers.groupBy("id_mut").count().where("count > 1").isEmpty():
        lake.publish(run, {INSURER_TABLE: path})
    return register_status(insurers, fact)
