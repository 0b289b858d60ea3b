"""Skew-resistant joins, running totals, quantiles and graph searches.

A national contract or broker account can make up a third of a table. A standard window or join sends all
rows for such a hot key to a single task. These functions are domain-agnostic and return the same
results as the standard operations while distributing the work across tasks.
"""
