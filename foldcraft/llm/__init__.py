"""Operators for preparing language-model training data.

Each module holds one operator that takes a DataFrame and column names;
:mod:`foldcraft.llm.jobs` applies them to whole tables.
"""
