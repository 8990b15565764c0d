"""Imputation and forecasting models for listings: categories, prices, discounts and segments."""
