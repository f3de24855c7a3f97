"""Jobs: each reads the tables of a data folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``. Jobs that persist models or tables write them under the
session's shared checkpoint folder.
"""
