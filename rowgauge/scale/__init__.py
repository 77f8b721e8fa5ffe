"""Utilities that keep partitions balanced under heavy key skew."""
