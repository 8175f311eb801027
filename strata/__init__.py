"""strata: retail, catalogue, sales, forecasting and modelling jobs on Spark.

The library turns raw operational tables (catalogue snapshots, outlet sales,
point-of-sale transactions, layoff notices, house listings, hourly grid load,
telecom subscribers, campaign calls, messages, photos, banknote scans and
passenger manifests) into cleaned tables, reports, features, fitted models and
scores.  Every job is a Spark plan: DataFrame and SQL operators for relational
work, MLlib for fitting, Structured Streaming for arriving data, and Arrow
batches only where per-pixel NumPy work is unavoidable.

Layout:

* ``strata.sources``   declared schemas, table readers, file sources and sinks
* ``strata.functions`` column expressions (rounding, text tokens, calendars, hashing)
* ``strata.operators`` reusable table operators (positions, quantiles, cleaning,
  profiling, sampling, neighbours, table changes)
* ``strata.ml``        model fitting and evaluation that runs as Spark jobs
* ``strata.plans``     the jobs of each domain, one module per source table
* ``strata.streaming`` streaming and incremental forms of the jobs
"""

__version__ = "0.1.0"
