"""Column expressions that use only Spark's built-in functions, so rows never leave the JVM."""
