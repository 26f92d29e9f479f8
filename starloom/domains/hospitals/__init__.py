"""Hospital ratings and quality measures from paginated API responses."""
