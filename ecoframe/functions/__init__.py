"""Column expressions shared by the jobs; all run inside the JVM except
:func:`ecoframe.functions.html.table_rows`, a vectorised pandas UDF."""
