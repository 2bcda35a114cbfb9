"""Cross-validation folds, Spark ML estimators, feature selection, scoring and reporting."""
