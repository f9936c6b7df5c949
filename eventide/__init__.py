"""Event analytics on Spark: clickstream, sensor, price and tag-post jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so it composes with ``df.transform`` and runs
unchanged on a laptop or a cluster. ``eventide.plans`` holds the named jobs
that read the stored tables; ``eventide.streaming`` holds their Structured
Streaming forms.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
