"""Reading the given tables, the writable warehouse and the landed CSV feeds."""
