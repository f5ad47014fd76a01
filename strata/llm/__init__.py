"""Operators that clean, check, format and encode text corpora for model training."""
