"""Features, data splits, estimators and metrics. Fitted models are small immutable objects."""
