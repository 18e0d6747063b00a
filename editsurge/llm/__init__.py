"""Operators that turn raw text and web pages into language-model training data.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to the tables of a
folder. Texts are never cut, sampled or capped: where an operator fits a model on a bounded
sample, the bound is one of its parameters.
"""
