"""riskfold: relational feature engineering and default-risk scoring on Spark.

The library turns an applicant table and its credit-history tables into one
row of features per applicant, stores feature blocks as keyed Parquet tables,
and validates, trains and applies boosted-tree models, all as Spark
DataFrame / MLlib jobs.

Sub-packages:

- ``sources``: declared schemas, table readers, ingest, the feature store and
  report sinks.
- ``functions``: column expressions (flags, code maps, safe ratios, time
  conversions).
- ``operators``: generic keyed operators: rollups, latest rows, encoders,
  ranks, splits, metrics, scalers, text and linear-algebra transforms,
  boosted trees.
- ``plans``: the credit feature blocks, the feature matrix, data checks and
  the end-to-end scoring jobs.
- ``streaming``: incremental versions of selected jobs.
"""

__version__ = "0.1.0"
