"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``tapline.llm.queries`` applies the operators to the corpus tables.
"""
