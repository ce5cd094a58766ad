"""Batch jobs that load, extend, repair and publish the warehouse."""
