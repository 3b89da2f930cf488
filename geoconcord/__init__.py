"""geoconcord: find where data sources disagree about the location of the same thing.

The library loads vendor well-header feeds and nested well records into
layered Parquet tables, standardizes their schemas, keys and geodetic datums,
measures ellipsoidal distances between the sources, and reports where they
disagree. Every operator is a DataFrame-to-DataFrame job on stock Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
