"""Entity resolution for listings, since the feed has no product id."""
