"""Jobs over a folder of review tables; each takes (spark, tables_dir) and returns a DataFrame."""
