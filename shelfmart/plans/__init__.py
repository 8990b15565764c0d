"""Batch jobs that load CSV listings through the cleaned zone and star schema into the warehouse."""
