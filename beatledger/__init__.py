"""Field-sales and retail-distribution analytics on Apache Spark."""

__version__ = "0.1.0"
