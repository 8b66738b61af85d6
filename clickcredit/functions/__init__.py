"""Column expressions used inside the jobs; all run JVM-side, none is a Python UDF."""
