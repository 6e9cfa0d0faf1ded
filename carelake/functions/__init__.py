"""Scalar column expressions and recoding rule tables."""
