"""Models trained on the feeds: traffic forecasts, traffic profiles and breach risk."""
