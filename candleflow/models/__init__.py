"""Models fitted on bar data: label probabilities, range forecasts, regimes and anomalies."""
