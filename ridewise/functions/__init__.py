"""Column expressions shared by tables and streams.  All are native Spark
expressions, so they stay inside whole-stage code generation."""
