"""Distributed default models: boosted trees, scoring, AUC and attributions."""
