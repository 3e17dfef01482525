"""Energy-meter analyses.  Each public job takes (spark, base) where ``base`` is the folder
holding the input tables as ``<name>.parquet``, and returns a lazy DataFrame."""
