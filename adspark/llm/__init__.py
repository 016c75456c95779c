"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame-to-DataFrame function;
``queries.py`` applies them to the tables of a data folder.
"""
