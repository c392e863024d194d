"""Column expressions built only from Spark built-in functions, so they run inside the JVM."""
