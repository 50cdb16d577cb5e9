"""Data splitting, training and evaluation for the payment classifiers."""
