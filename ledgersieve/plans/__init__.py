"""Batch jobs that read exports, process them and write the results."""
