"""End-to-end jobs, one module per data set.

Each query function takes ``(spark, base)`` where ``base`` is the folder
holding the raw Parquet tables, and returns a DataFrame.  Jobs that must
leave tables behind write them under the session's checkpoint folder (or a
folder the caller passes) and return what they wrote.
"""
