"""DuckDB statements of build contents checked apart from their generated ids."""
