"""Data quality checks that catch issues in source tables and features before the pricing model reads them."""
