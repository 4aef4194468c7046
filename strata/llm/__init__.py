"""Corpus preparation for language-model training.

Each module holds one operator on Spark DataFrames: toxicity scoring, line
and near-duplicate removal, benchmark decontamination, packing, quality
rules, language identification, sharding, URL filtering and n-gram scoring.
``queries`` applies them to the tables of a folder.
"""
