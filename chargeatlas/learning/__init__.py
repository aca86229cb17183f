"""Models for trend analysis, forecasting, city segmentation and equipment data imputation."""
