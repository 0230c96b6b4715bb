"""Queries: each function takes (spark, root) and returns a DataFrame."""

from brewstat.plans import (
    approx, attribution, campaigns, demand, economics, marts, panel_refresh, quality, reporting, retention, rfm,
)

__all__ = ["approx", "attribution", "campaigns", "demand", "economics", "marts", "panel_refresh", "quality", "reporting", "retention",
           "rfm"]
