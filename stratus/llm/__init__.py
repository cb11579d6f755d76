"""Preparation of text corpora for language-model training.

Operators on tables of documents: quality and toxicity scores, near
duplicates, benchmark decontamination, source mixing, tokenised files,
licence notices, personal data, language-model scores and vector search.
"""
