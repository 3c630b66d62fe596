"""Preparation of language-model training data: cleaning, de-duplication, mixing and packing.

Nothing outside this package imports it.
"""
