"""Ready-to-run jobs, one per report or maintenance task.

Every job takes a Spark session and the folder holding the warehouse tables
(``<name>.parquet`` per table) and returns its result as a DataFrame.  Jobs
that write open a fresh warehouse under the session's shared checkpoint
folder, seeded from the given tables, so the given folder is only read.
"""
