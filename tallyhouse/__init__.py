"""An e-commerce data warehouse built on Apache Spark.

The shop's five operational tables are ingested into a raw layer, cleaned in a staging layer and aggregated
into marts, with data quality checks between stages. Loads, reports, models and streams build on those layers.
"""

__version__ = "0.1.0"
