"""Preprocessing, classifiers, model selection and model persistence."""
