"""Credit scoring from retail transactions with Spark."""

__version__ = "0.1.0"
