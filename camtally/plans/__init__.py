"""Batch reports and jobs over detections, composed from the operators."""
