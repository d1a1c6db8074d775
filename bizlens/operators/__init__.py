"""DataFrame-to-DataFrame operators: cleaning, profiling, aggregation, series,
features, models, metrics, anomalies, segmentation and forecasting."""
