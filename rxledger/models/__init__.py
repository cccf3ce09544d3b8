"""ML models: resolution risk, category imputation, forecasting and supplier segmentation."""
