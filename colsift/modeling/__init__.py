"""Tabular modeling: feature type inference, scaling, one-hot encoding and logistic regression."""
