"""Operators that turn raw web and chat data into language-model training data."""
