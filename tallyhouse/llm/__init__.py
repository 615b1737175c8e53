"""Text corpus preprocessing for language model training.

This package is optional: nothing else in the library imports it.
"""
