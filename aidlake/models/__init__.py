"""Models trained on the register: imputation, clustering, recommendation and anomaly detection."""
