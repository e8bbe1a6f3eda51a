"""Jobs: each takes a SparkSession and the folder holding the tables.

A folder holds one parquet dataset per table, named after the table
(``event_messages.parquet``, ``event_archive.parquet`` ...).  Job parameters
default to the tracker's settings; the clock defaults to the end of the data
(see :mod:`sessionflow.plans.common`).
"""
