"""Analyses of prices, discounts and the catalogue over time.

Per-product windows always run on rows pre-aggregated to one per day or month, so partition size
is bounded by the date range regardless of how often the product is listed.
"""
