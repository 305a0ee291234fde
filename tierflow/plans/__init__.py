"""Batch jobs. Each takes its inputs and output tables as arguments and reports its results."""
