"""Skew-resistant DataFrame operators that stay distributed when one warehouse produces most of the data."""
