"""Writers for Parquet tables, the catalog, CSV archives, export folders and databases."""
