"""Reading and writing tables: the staged feed, Parquet tables, CSV text and daily partitions."""
