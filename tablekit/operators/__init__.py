"""Generic table operators over Spark DataFrames."""
