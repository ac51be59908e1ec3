"""Training, scoring and run tracking on top of Spark ML."""
