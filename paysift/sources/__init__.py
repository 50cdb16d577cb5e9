"""Read delivered files and write tables on any file system accessible to Spark."""
