"""Reading and writing tables: schemas, CSV exports, stored Parquet tables and scratch space."""
