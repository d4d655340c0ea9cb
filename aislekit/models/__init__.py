"""Classifiers, hyperparameter tuning and model explainability."""
