"""Data quality checks for every layer: CSV text, raw deliveries and star schema constraints."""
