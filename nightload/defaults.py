"""Default dates for loads, reports and models."""

from datetime import datetime

BUSINESS_START = datetime(2022, 1, 1)

# Run times of the last two warehouse loads.
PREVIOUS_RUN_TIME = datetime(2024, 7, 1)
RUN_TIME = datetime(2025, 1, 1)

# The last closed year-end report: its business (as-of) time, and the system time at which it was produced.
REPORT_BUSINESS_TIME = datetime(2023, 12, 31)
REPORT_SYSTEM_TIME = datetime(2024, 1, 5)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
CHURN_TRAINING_END = datetime(2023, 1, 1)
DELIVERY_TRAINING_END = datetime(2024, 7, 1)

# Plans activated at or after this time do not have a full one-year observation window yet.
CHURN_LABELS_END = datetime(2024, 1, 1)
