"""Jobs: each binds operators to the raw tables of a data folder.

Every job is a function ``job(spark, data_dir, ...) -> DataFrame``; the data
folder holds the raw tables as ``<table>.parquet``.
"""
