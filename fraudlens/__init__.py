"""Fraud detection for instant payments on Spark: ingest, counters, models and decisions."""

from fraudlens.config import CounterPolicy, ForestParams

__all__ = ["CounterPolicy", "ForestParams"]
__version__ = "0.1.0"
