"""Audit pipeline steps and reports, each implemented as a DataFrame transformation."""
