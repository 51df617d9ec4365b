"""Dimensionality reduction, clustering, model fitting and evaluation."""
