"""DataFrame operators for keyed time series, with no market-specific logic."""
