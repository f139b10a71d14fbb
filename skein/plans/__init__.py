"""Jobs: each function takes ``(spark, data_dir)``, reads the stored tables it
needs from ``data_dir`` and returns its result as a DataFrame."""
