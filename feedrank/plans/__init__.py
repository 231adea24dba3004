"""Complete jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the service's
tables (``<folder>/<table>.parquet``) and returns its result as a
DataFrame. Jobs that publish tables also take a ``target`` folder; by
default they write under the session's shared checkpoint folder.
"""
