"""Data sources and sinks: vendor feeds, the landing zone and the store."""
