"""Bronze, silver and gold jobs and analyses for a music catalogue, on Apache Spark."""

__version__ = "0.1.0"
