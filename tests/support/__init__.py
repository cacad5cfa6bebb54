"""Test helpers: small tables, a sequential reference model, and result comparison against DuckDB."""
