"""Preparing text corpora for language-model training.

Operators take and return DataFrames: language identification, quality and
toxicity scoring, exact and near deduplication, nearest neighbours, token
files, packing, source mixing and archive audits.  ``jobs`` applies each of
them to the tables of a folder.  Nothing else in the library depends on this
package.
"""
