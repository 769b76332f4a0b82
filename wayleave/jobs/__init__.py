"""Batch jobs that run plans and publish the results to a store."""
