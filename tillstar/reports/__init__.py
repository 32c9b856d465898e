"""Business reports. Each takes a SparkSession and a raw data directory or published warehouse."""
