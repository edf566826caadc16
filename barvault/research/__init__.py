"""Statistics and models on daily returns, for building research universes and finding bad data."""
