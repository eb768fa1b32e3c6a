"""Preparing training text for language models: one module for each operator.

Operators take DataFrames and return DataFrames; the last function of each
module applies its operator to the tables of a data folder.
"""
