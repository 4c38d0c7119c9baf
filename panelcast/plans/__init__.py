"""Jobs: each reads the tables in a data folder and returns (or writes) one result.

Every job takes ``(spark, data_dir)``; tables are read as
``<data_dir>/<table>.parquet``. Jobs that keep a result write it under the
session's shared folder (see :mod:`panelcast.session`) and return the table as
written.
"""
