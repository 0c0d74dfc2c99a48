"""Read and write Parquet tables, CSV feeds and relational databases."""
