"""Operators that turn crawled text into training data for language models.

Each module holds one operator as plain functions from DataFrames to
DataFrames; ``queries`` applies them to the tables of a data folder. Text is
always read whole. Words are separated by ASCII white space, which is also what
``bytes.split`` does, so Python stages take texts as UTF-8 bytes.
"""
