"""Burnout model inputs, preprocessing, training, scoring and published versions."""
