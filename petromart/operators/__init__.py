"""DataFrame-to-DataFrame operators: joins, validation, keys, aggregates, checks."""
