"""Learned models over the workload tables, trained and scored with Spark MLlib and SQL aggregates."""
