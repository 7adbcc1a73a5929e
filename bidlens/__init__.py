"""bidlens: Spark jobs for advertising bid logs.

The package turns raw bid-log text into a typed Parquet log, reports delivery-funnel
metrics by region, app, hour and business area, builds weighted tag profiles per
device identity, analyses stored reverse-geocoding replies, and groups linked
entities with connected components.  Every operator is a function from DataFrames
to DataFrames built on Spark's own expressions, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans partial aggregation for all of them.

Layout:

- ``functions``: Column expressions (log schema, typing rules, funnel metrics,
  identity priority, device codes, geohash, reply fields).
- ``sources`` / ``sinks``: readers and writers at the edges.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: runnable jobs that read tables from a folder and compose operators.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
