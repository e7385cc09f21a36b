"""Redshift regressors and galaxy shape classifiers."""
