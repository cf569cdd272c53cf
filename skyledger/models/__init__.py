"""Prediction and segmentation models, trained with Spark on the source tables."""
