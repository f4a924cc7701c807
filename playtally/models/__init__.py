"""Segmentation and prediction models, each with an evaluation report."""
