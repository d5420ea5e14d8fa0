"""Business logic for the market tables: DataFrame transformations independent of storage paths."""
