"""Preparation of language-model training data: one module per operation, each with its job over a folder of tables."""
