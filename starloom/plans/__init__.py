"""The marketplace warehouse: staging, dimensions, facts, audits and reports.

Each job function takes the SparkSession and the folder holding the raw
extracts as Parquet (one ``<table>.parquet`` per source table) and returns a
DataFrame.  Jobs that must write a table write it below the session's
checkpoint folder and return what they read back.
"""
