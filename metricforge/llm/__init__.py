"""Operators for preparing language-model training data: deduplication,
filtering, decontamination, mixing, sharding and token output."""
