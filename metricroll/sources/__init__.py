"""Event readers for Parquet tables, SQL warehouses, text exports and positional rows."""
