"""Column expressions shared by the batch operators and streaming jobs."""
