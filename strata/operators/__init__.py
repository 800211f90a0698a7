"""Reusable DataFrame -> DataFrame operators: cleansers, surrogate keys and rule checks."""
