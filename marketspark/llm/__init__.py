"""Operators that prepare large text and embedding tables for language-model training."""
