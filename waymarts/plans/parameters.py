"""Dates used by the predefined queries. The underlying functions accept any date."""

from datetime import date, datetime

# The UTC timestamp recorded on recommendations.
AS_OF = datetime(2022, 5, 24)

# The processing date for single-day jobs.
DAY = date(2022, 5, 1)

# The first day of the holdout period for each backtest or model.
CONTACT_CUTOFF = date(2022, 4, 25)
BEHAVIOUR_CUTOFF = date(2022, 5, 8)
FORECAST_CUTOFF = date(2022, 5, 15)

# Users with no activity since this date (four weeks before the log ends) are deleted.
RETENTION_CUTOFF = date(2022, 4, 24)
