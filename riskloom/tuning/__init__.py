"""Search spaces, hyperparameter searches and nested cross-validation."""
