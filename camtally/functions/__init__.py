"""Column expressions. None of these functions trigger a Spark job."""
