"""Column functions. All use built-in Spark expressions and run in the JVM."""
