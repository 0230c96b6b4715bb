"""Customer and subscription analytics for a capsule-coffee business, on Spark.

Raw feeds (customers, subscriptions, charges, shipments, shop and machine
orders, marketing touches) are cleaned, resolved into persons, rolled into
marts and analysed for seasonality, stockouts, retention, lifetime value,
RFM segments, attribution and acquisition cost, all as DataFrame jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
