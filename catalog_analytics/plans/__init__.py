"""Table-level queries and jobs over the catalog tables.

Each public query takes ``(spark, sf_dir)``, where ``sf_dir`` is the folder that
holds the catalog tables as Parquet, and returns a lazy DataFrame.
"""
