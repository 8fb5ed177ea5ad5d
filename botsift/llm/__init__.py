"""Preparing text for language-model training, one module per operation.

Each module offers a DataFrame -> DataFrame function with its own parameters.
``jobs`` applies them to the tables of a dataset folder.
"""
