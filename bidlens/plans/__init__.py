"""Batch jobs that apply operators to source tables and write the results to table stores."""
