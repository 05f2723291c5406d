"""Join helpers: the geography snowflake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Nation to region names: (nation_id, nation_name, region_name).

    ``nations`` and ``regions`` are the staging views. Spark broadcasts them from
    their known size as long as they are small.
    """
    return (nations.select("nation_id", "nation_name", "region_id")
            .join(regions.select("region_id", "region_name"), "region_id", "inner")
            .select("nation_id", "nation_name", "region_name"))


def join_geography(df: DataFrame, geo: DataFrame, nation_col: str = "nation_id",
                   nation_alias: str = "nation_name", region_alias: str = "region_name") -> DataFrame:
    """Inner join ``df`` to the geography on its nation key; unknown nations drop out."""
    g = geo.select(F.col("nation_id").alias("_geo_nation_id"),
                   F.col("nation_name").alias(nation_alias),
                   F.col("region_name").alias(region_alias))
    return df.join(g, df[nation_col] == g["_geo_nation_id"], "inner").drop("_geo_nation_id")
