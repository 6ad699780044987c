"""Statistical and machine learning models for the monthly panel data."""
