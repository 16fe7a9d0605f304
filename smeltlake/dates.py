"""Default dates for the 2024 reporting year. Every job that uses one accepts it as a parameter."""

from datetime import date

YEAR_START = date(2024, 1, 1)

# The day after year end. Profiles and features are computed as of this date.
RUN_DATE = date(2025, 1, 1)

# The Q3 financial close includes only data ingested before this date.
QUARTER_CLOSE = date(2024, 10, 1)

# Split point for a two-part replay. The message stream retains only the last week of the year.
STREAM_MIDWEEK = date(2024, 12, 29)

# The first day of each month from February 2024 to January 2025.
MONTHLY_RUN_DATES = (*(date(2024, month, 1) for month in range(2, 13)), RUN_DATE)

# Baseline feature date for drift detection.
DRIFT_BASELINE = date(2024, 6, 1)

# Models are retrained at the start of these quarters.
MODEL_CYCLES = (date(2024, 4, 1), date(2024, 7, 1), QUARTER_CLOSE)

# Cutoffs that split the year into two bulk deliveries and two single-day deliveries.
DELIVERY_CUTOFFS = (QUARTER_CLOSE, date(2024, 12, 30), date(2024, 12, 31))

# The files delivered on this date were sent in error.
BAD_DELIVERY_DATE = date(2024, 10, 3)

# First and last day of the two weeks around the November sale.
SALE_START = date(2024, 11, 25)
SALE_END = date(2024, 12, 8)
