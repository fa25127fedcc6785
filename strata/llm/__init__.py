"""Operators and pipeline stages that prepare text for language-model training."""
