"""Operators that turn raw text, web pages and chat logs into language-model training data."""
