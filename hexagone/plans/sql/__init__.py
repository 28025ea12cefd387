"""DuckDB statements of query results, used by the tests."""
