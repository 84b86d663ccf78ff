"""Analyses implemented as DataFrame transformations, compatible with ``DataFrame.transform``."""
