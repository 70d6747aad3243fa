"""Models trained on usage data: segmentation, churn, traffic forecasting and anomaly detection."""
