"""DataFrame transformations: cleaning, the star schema split, and skew-resistant operators."""
