"""PySpark jobs for reporting, table loading, test data generation and export protection."""

__version__ = "0.1.0"
