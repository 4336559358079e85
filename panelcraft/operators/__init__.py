"""DataFrame-to-DataFrame operators: joins, pivots, de-duplication, table utilities."""
