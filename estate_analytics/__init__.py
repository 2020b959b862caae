"""Real-estate agency analytics on Spark.

Listings, sales, ratings, realtors and badge swipes are read as Parquet
tables; every report, calculation, data-quality rule, change-feed merge,
stream and generator is a DataFrame job built from Spark's own operators.
"""

from estate_analytics.sources.tables import Tables

__all__ = ["Tables"]
