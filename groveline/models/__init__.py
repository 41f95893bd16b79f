"""Classifier training, persistence and inference on Spark."""
