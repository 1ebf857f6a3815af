"""A music-streaming warehouse on Spark that builds a validated star schema and reports from JSON logs."""

__version__ = "0.1.0"
