"""rowvet: record-quality checks for tables and streams on Spark."""

__version__ = "0.1.0"
