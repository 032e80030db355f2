"""Deterministic prediction and planning models trained on the documents."""
