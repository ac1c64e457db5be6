"""User-facing reports: dashboard panels, forecast accuracy and data quality."""
