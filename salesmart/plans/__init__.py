"""Composed plans: the sales mart layers, one function per report, and whole jobs."""
