"""Statistical models over the marts: anomalies, forecasts and churn risk."""
