"""Column expressions that use only Spark built-in functions, so they run in the JVM and never raise on bad data."""
