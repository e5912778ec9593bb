"""Column expressions shared by all jobs. They use built-in Spark functions only."""
