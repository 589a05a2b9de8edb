"""Operators that turn raw text collections into language-model training data."""
