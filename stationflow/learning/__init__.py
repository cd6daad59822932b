"""Models fitted to the observations: cycles, biases, clusters, forecasts and fault scores."""
