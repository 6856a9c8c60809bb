"""Operators for preparing language-model training data: mixing, packing, filtering, search, scoring."""
