"""Structured Streaming jobs for incoming article deliveries.

Each job processes all available data and then stops. When restarted with the same ``output_dir``,
it resumes from its checkpoint without losing or duplicating deliveries.
"""
