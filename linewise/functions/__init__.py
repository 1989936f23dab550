"""Column expressions shared by the readers and jobs; all are built-in Spark expressions."""
