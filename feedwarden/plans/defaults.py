"""The default reporting period for jobs, fixed so that results are reproducible."""

from datetime import datetime

# The end of the period, used as the current time in freshness reports. `as_of=None`, the command-line default, means
# wall-clock time.
AS_OF = datetime(2025, 3, 17)

# Models are trained on data polled before this time and score the rest.
TRAINING_END = datetime(2025, 3, 13)

# The arrival times at which stored summaries are refreshed.
REFRESH_TIMES = (datetime(2025, 3, 14, 17), datetime(2025, 3, 16, 23, 30))
