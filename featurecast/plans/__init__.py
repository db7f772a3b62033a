"""End-to-end jobs over the metering tables.

Every job is a function ``job(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame; jobs that persist models or
stream write under the session's shared checkpoint folder.
"""
