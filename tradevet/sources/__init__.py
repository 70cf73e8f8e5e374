"""Read feeds and persist results on any file system supported by Spark."""
