"""salelens: shop behaviour-log analytics on Spark.

The package turns an online shop's action log, buyer profiles and labelled
user-merchant pairs into sale-day rankings, buyer demographics, per-pair
behavioural features and a bagged-tree repeat-buyer model.  Every job is a
DataFrame plan, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation; trees grow in the tasks that have
their rows.

Layout:

* ``sources``   -- typed table readers, raw text-line parsing and sinks
* ``functions`` -- column expressions shared by the jobs
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs (reports, features, model, quality, storage)
* ``streaming`` -- Structured Streaming versions of the running reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
