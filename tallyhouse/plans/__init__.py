"""Batch jobs that combine sources and operators to write the warehouse tables."""
