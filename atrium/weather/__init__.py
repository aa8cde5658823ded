"""Weather API document processing: validation, history and forecasts."""
