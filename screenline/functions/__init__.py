"""Scalar column expressions: titles, names, times, dates."""
