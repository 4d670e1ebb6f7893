"""Column expressions. All are evaluated in the JVM and none triggers a Spark job."""
