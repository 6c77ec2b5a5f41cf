"""PySpark jobs for market basket analysis, categorical encoding and decision trees."""

__version__ = "0.1.0"
