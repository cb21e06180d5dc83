"""Models for imputation, record linkage and anomaly detection."""
