"""daycast: daily demand analytics and modelling on Spark DataFrames.

The package turns a raw feed of fuel delivery records into daily demand
series, keyed feature and label tables, chronological splits, a random-forest
demand model with champion/challenger promotion, and batch predictions.
Every step is a DataFrame-to-DataFrame function with column names as
arguments, so the work stays on the cluster and nothing data-sized is
collected to the driver.

Layout:
  functions/  scalar column expressions (rounding, keys, calendar parts)
  sources/    CSV parsing and the versioned Parquet table store
  operators/  cleaning, aggregation, features, feature tables, splits,
              encoding, the forest, evaluation and table checks
  plans/      the nightly preparation, training and prediction jobs
  streaming/  Structured Streaming versions of landing, dedup and aggregates
"""

__version__ = "0.1.0"
