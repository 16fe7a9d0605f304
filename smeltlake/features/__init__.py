"""Historical feature backfills and point-in-time feature lookups."""
