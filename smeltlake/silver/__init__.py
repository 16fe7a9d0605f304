"""Silver zone: typed, deduplicated and masked tables, and the order history."""
