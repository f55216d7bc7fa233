"""Reading and writing shop tables: Parquet, JSON lines, CSV, JDBC and exported documents."""
