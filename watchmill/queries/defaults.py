"""Default dates and timestamps that keep query results reproducible."""

from datetime import date, datetime

# As-of timestamp for reports.
NOW = datetime(2025, 7, 1)
# In queries that load twice, the initial load reads only data delivered before this date.
FIRST_RUN = date(2025, 6, 1)
