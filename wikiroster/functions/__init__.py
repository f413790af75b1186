"""Column functions: pure expressions that run inside Spark's JVM over whole tables."""
