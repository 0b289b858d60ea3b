"""Transformations from source tables to model input and back. Each takes DataFrames and returns a DataFrame.

Every transformation processes all bids at once. Unless it is called with ``scope="portfolio"``, a bid's
result does not depend on the other bids in the batch.
"""
