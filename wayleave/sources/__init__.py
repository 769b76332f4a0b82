"""Reading the registry and writing results: schemas, input tables, published tables and reports."""
