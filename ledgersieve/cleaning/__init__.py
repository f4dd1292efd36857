"""Clean and deduplicate raw exports into one row per entry and one row per account."""
