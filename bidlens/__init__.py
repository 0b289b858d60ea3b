"""Spark jobs that prepare, price and monitor parcel-shipping contract bids.

A *bid* is a contract offer, an *account* is a customer's shipping account on it, a *group* is one
priced service line, a *product* is a family of services, a *mode* is a family of products, and an
*incentive* is a discount on the list price (0.25 is 25%).
"""

__version__ = "0.1.0"
