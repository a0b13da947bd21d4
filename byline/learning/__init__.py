"""Machine learning models for metadata imputation and forecasting."""
