"""Feature tables, dataset pipelines, file ingestion and tracked model training on PySpark."""

__version__ = "0.1.0"
