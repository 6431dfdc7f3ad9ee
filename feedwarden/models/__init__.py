"""Models trained on historical feed data: forecasting, route clustering and anomaly detection."""
