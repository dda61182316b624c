"""pantau: a Spark-native keyword-demand tracker for social posts.

The package lands a stream of JSON posts in a date-partitioned lake, curates
each Jakarta day (last-write dedup, retweet and language filters, text
cleaning, time parsing), loads the curated rows into a warehouse table and a
search feed, and builds summary marts and analytics over the curated history.

Modules:

- ``config`` / ``schemas``: parameters with their defaults, and table schemas.
- ``functions``: column expressions (text cleaning, time parsing, keyword
  matching, JSON payload handling).
- ``operators``: DataFrame -> DataFrame transforms (curation, marts, audits,
  trends, graphs, sketches, models).
- ``sources``: readers and writers for the raw lake, the topic, the warehouse
  and the search feed.
- ``streaming``: Structured Streaming jobs over the post topic and the lake.
- ``plans``: end-to-end jobs and one ``(spark, tables_dir)`` entry per report.
"""

__version__ = "0.1.0"
