"""martforge: order analytics, claims reporting and data-quality jobs on Spark.

The library turns raw shop tables (customers, orders, payments), a synced revenue
feed, load-stamped order batches, customer addresses and an insurance-claims
system into staging tables, a customer dimension, an order fact, a wide
reporting table and a family of reports, checks and loaders.  Every operator is
a plain function over DataFrames and Columns built from Spark's own
expressions, so Catalyst plans it and it runs unchanged on a cluster.

Packages:

- ``martforge.functions``  column transforms (surrogate keys, money, addresses)
- ``martforge.sources``    reading declared sources, publishing views and
  tables, the control-table loader
- ``martforge.operators``  models, reports, checks and approximate summaries
- ``martforge.plans``      multi-step runs: a full project build, incremental
  refreshes
- ``martforge.streaming``  Structured Streaming versions of the feeds
- ``martforge.jobs``       runnable jobs taking ``(spark, tables_dir)``
- ``martforge.cli``        run any job by name from the command line
"""

__version__ = "0.1.0"
