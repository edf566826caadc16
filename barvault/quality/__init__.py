"""Data-quality checks. Each returns failing rows or counts; `report` aggregates the totals."""
