"""Features and MLlib models: failing grades, role decisions, usage clusters and access anomalies."""
