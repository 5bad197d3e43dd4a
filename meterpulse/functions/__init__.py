"""Scalar column expressions and domain constants."""
