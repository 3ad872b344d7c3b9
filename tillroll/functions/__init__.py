"""Column expressions shared by operators and jobs. All are native Spark SQL."""
