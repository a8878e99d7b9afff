"""Groups of app names that likely denote one app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions import normalised_name
from catalog_analytics.operators.components import connected_components, star_links
from catalog_analytics.plans.listings import clean_listings
from catalog_analytics.sources.tables import read_listings

# Listing fields that identify one app across names, and the least review count
# for a fingerprint to be specific enough.
FINGERPRINT = ("category", "reviews", "installs", "last_updated", "current_version", "android_version")
MIN_FINGERPRINT_REVIEWS = 1000


def name_links(typed: DataFrame) -> DataFrame:
    """Links between names with equal normalised form or an identical listing fingerprint."""
    by_name = star_links(typed.withColumn("__norm", normalised_name("app")), "__norm", "app")
    complete = F.lit(True)
    for c in FINGERPRINT:
        complete = complete & F.col(c).isNotNull()
    printed = typed.where(complete & (F.col("reviews") >= MIN_FINGERPRINT_REVIEWS)).withColumn(
        "__print", F.struct(*FINGERPRINT)
    )
    by_print = star_links(printed, "__print", "app")
    return by_name.unionByName(by_print)


def name_clusters(typed: DataFrame) -> DataFrame:
    """One row per app name: its cluster (smallest name in it) and cluster size."""
    nodes = typed.where(F.col("app").isNotNull()).select(F.col("app").alias("node")).distinct()
    labels = connected_components(nodes, name_links(typed))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("app"), F.col("label").alias("cluster"), "size"
    )


def name_variant_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return name_clusters(clean_listings(read_listings(spark, sf_dir)))
