"""editsurge: find and classify bursts of editing activity in wiki edit logs with Spark.

The package is organised by role:

- ``sources``: typed readers and writers (history dump text, label sheets, change feeds,
  feature sets, published items).
- ``functions``: column expressions shared by the operators (time buckets, entropy,
  edit flags, URLs, numerically safe maths).
- ``operators``: DataFrame -> DataFrame building blocks (filters, aggregations,
  window statistics, joins).
- ``ml``: splits, scalers, metrics and model training on MLlib.
- ``plans``: end-to-end jobs that read a folder of tables and compose the operators.
- ``streaming``: Structured Streaming landings and incremental queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "ml"]
