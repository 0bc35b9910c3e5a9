"""DataFrame-to-DataFrame operators: profiling, anomalies, matching, metrics, preparation."""
