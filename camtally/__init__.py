"""Deduplicate and count camera detections with Apache Spark."""

__version__ = "0.1.0"
