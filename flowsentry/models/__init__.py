"""Classifiers, cross-validation, the model registry, and evaluation metrics."""
