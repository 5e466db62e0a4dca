"""Column expressions that evaluate entirely in the JVM and never trigger a Spark job."""
