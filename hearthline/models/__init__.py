"""Models fitted to the readings: baselines, regressions, clusters and forecasts."""
