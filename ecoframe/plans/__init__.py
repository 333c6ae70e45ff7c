"""Analysis jobs. Each public job takes ``(spark, root)``, where ``root`` is
the folder holding the input tables, and returns a DataFrame; the building
blocks they share take and return DataFrames."""
