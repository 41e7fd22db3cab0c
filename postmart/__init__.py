"""postmart: a Spark-native retail sales warehouse.

Landing tables (OLTP snapshots and reseller CSV/XML drops) are validated,
deduplicated and conformed into a star schema of six dimensions and one sales
fact, loaded by type-1 upserts, and reported on (top products per region, data
quality). Every step is a DataFrame or Column function, so Catalyst plans the
whole job and it runs the same on one machine or on a cluster.
"""

__version__ = "0.1.0"
