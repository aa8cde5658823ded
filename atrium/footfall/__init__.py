"""Footfall pipelines: the camera dimension, hourly people counts and mall-level metrics."""
