"""Velolake: Spark jobs that turn bike-share feed polls into tables, trips and fleet analytics."""

__version__ = "0.1.0"
