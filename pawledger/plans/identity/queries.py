"""Predefined entity resolution reports over a directory of export feeds."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.plans.identity import matching
from pawledger.plans.silver.derived import read_silver
from pawledger.sources.exports import read_exports


def owner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owner IDs from all sources into households by shared emails and phone numbers."""
    return matching.resolve_households(read_exports(spark, data_dir))


def owner_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of owner IDs that are likely duplicates, allowing for small spelling differences."""
    return matching.find_similar_owners(read_exports(spark, data_dir))


def pets_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pets registered under multiple IDs by matching on microchip number."""
    return matching.find_pets_sharing_microchip(read_silver(spark, data_dir))
