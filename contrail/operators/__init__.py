"""Reusable building blocks: DataFrame in, DataFrame out."""
