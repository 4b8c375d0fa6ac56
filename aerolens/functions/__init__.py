"""Column expressions over the feed; each returns a ``pyspark.sql.Column``."""
