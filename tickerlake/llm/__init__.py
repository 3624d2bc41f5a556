"""Preparing text corpora for language-model training: tokenising, scoring, cleaning and de-duplicating.

Every operator takes and returns DataFrames.  ``reports`` applies each one to the
stored ``documents`` or ``embeddings`` table with production parameters.
"""
