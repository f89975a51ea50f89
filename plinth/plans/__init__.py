"""Named jobs over the input tables.  Each takes (spark, data_dir, ...) and returns a DataFrame."""
