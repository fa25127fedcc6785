"""Composed jobs: the layer pipeline and the batch reports built on it."""
