"""tillroll: retail data preparation and star-warehouse jobs on Apache Spark.

The package turns raw retail feeds (customers, products, sales) into clean
prepared tables, loads a five-table star warehouse and answers sales reports.
Every step is a lazy ``DataFrame -> DataFrame`` transform built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and pick join and aggregation strategies.

Subpackages:

* ``functions`` -- column expressions (missing tokens, text, numbers, dates, money).
* ``operators`` -- table transforms (columns, filters, repairs, dedup, quantiles,
  profiles, integrity checks, joins, seeded synthetic columns).
* ``sources`` -- raw feed readers, CSV scan and sink, the warehouse table store.
* ``plans`` -- end-to-end jobs: preparation, warehouse load, reports, enrichment.
* ``streaming`` -- Structured Streaming ingest of the sales feed.
"""

__version__ = "0.1.0"
