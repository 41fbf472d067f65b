"""Statistical models of returns and features, fitted across the cluster."""
