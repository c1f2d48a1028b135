"""demandcast: hourly demand features and forecasts per city zone, on Spark.

The package turns raw trip, weather and request tables into an hourly demand
panel per zone, a wide feature table, training windows, fitted forecasters and
scored request tables. Every step is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and the work runs on executors.

Subpackages:

- ``sources``: fixed schemas, readers and writers for the raw tables.
- ``functions``: column expressions (calendar, holidays, scores, weather).
- ``operators``: DataFrame transformations (cleaning, panel, features,
  windows, scaling, splits, evaluation, requests).
- ``models``: forecasters fitted and applied on Spark.
- ``plans``: the named jobs, each a function of ``(spark, source_dir)``.
- ``streaming``: Structured Streaming versions of ingest, panel and scoring.
"""

__version__ = "0.1.0"
