"""Data sources: monthly CSV files, Parquet with schema drift, the zone lookup and JSON feeds."""
