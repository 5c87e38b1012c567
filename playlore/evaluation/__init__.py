"""Model evaluation: holdout metrics, cross-validation and hyperparameter search."""
