"""aerolens: Spark-native analytics for airport flight feeds.

The library reads an airport's arrival and departure feed (nested JSON records,
either as JSON-lines text or already landed in Parquet), flattens it into a
six-column flight record and answers operational questions about it: busiest
destinations, gate use, fleet mix, cancellations and strikes, traffic profiles,
feed quality, deduplication, streaming counts and simple forecasts.

Every analysis is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst can prune columns, push filters into the
scan and pre-aggregate before every shuffle.  Modules:

* ``aerolens.schema``     -- declared nested feed schema and flat record layout
* ``aerolens.functions``  -- column expressions (gate labels, scheduled time, ...)
* ``aerolens.sources``    -- readers: Parquet tables, JSON-lines files, feed text
* ``aerolens.operators``  -- reusable relational building blocks
* ``aerolens.plans``      -- the analyses themselves
* ``aerolens.streaming``  -- Structured Streaming versions of the feed jobs
* ``aerolens.jobs``       -- one entry point per analysis taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
