"""Machine learning jobs on the daily tables: per-area regression, forecasting, clustering and anomaly detection."""
