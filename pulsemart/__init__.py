"""pulsemart: a Spark-native heart-rate warehouse.

Readings from wearable devices arrive as topic messages and hourly JSON lake
files; users and activities arrive as change logs of operational tables.
pulsemart stages them incrementally, models them as a star schema (type 2
user and activity dimensions, calendar and time-of-day dimensions, and a
heart-rate fact with per-exercise statistics), checks them with declared
data-quality assertions and answers research questions over the result.

Every operator is a plain function over DataFrames or Columns, so Catalyst
plans the whole pipeline and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
