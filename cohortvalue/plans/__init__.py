"""End-to-end jobs. Each takes a SparkSession, paths and settings, reads and validates its input and writes results."""
