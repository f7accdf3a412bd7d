"""Column expressions composed entirely of Spark built-in functions, so they run in the JVM."""
