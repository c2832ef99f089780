"""Profile, prepare, model and diagnose large tables on Apache Spark."""

__version__ = "0.1.0"
