"""Default dates and timestamps for plans, fixed so that results are reproducible."""

from datetime import date, datetime

# Ingestion run times. Requested date ranges end on the day before the run.
RUN_TIME = datetime(2026, 12, 31, 20, 0)
REQUEST_END = date(2026, 12, 30)
RESTART_TIME = datetime(2026, 12, 31, 21, 0)
SCHEDULED_TIMES = (datetime(2026, 11, 1), datetime(2026, 11, 29), RUN_TIME)

# Two historical as-of timestamps for reproducing and comparing research results.
KNOWN_AT = datetime(2026, 1, 1, 0, 30)
KNOWN_LATER = datetime(2026, 8, 1, 0, 30)

# First and last cutoff dates of the monthly panel.
PANEL_FIRST_MONTH = date(2024, 2, 1)
PANEL_LAST_MONTH = date(2026, 11, 1)

# Inclusive end date for weekly sampling.
SAMPLES_END = date(2026, 12, 9)

# Train/test split: models are trained on earlier dates and evaluated from this date onward.
MODEL_SPLIT = date(2026, 1, 1)
