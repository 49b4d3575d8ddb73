"""Spark jobs for video service audience analytics."""
