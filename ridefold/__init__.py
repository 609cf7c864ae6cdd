"""ridefold: a Spark-native bronze/silver/gold pipeline for ride-hailing trip feeds.

Raw rider and driver snapshots plus a change log of trip versions are cleaned,
deduplicated, upserted into a current-state table, joined into one wide fact
table and summarised into reports. Every step is a DataFrame transformation, so
Catalyst plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
