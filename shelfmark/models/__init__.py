"""Classifier architectures, distributed training and model persistence."""
