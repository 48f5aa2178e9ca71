"""Models trained on the staging tables: segmentation, forecasting, recommendations and price response."""
