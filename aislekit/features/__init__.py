"""Feature transforms that are fitted once, saved, and applied unchanged to new data."""
