"""Spark-native loading and analysis of date-sharded mobile-game event exports."""

__version__ = "0.1.0"
