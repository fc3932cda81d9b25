"""Outputs: the partitioned tick table, CSV snapshot files, JDBC tables and the trade history."""
