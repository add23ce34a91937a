"""Preparation of text corpora for language-model training.

Each module holds one operator: near-duplicate search, benchmark
decontamination, quality scoring, line de-duplication, sequence packing, web
archives, vector de-duplication, token counts, host reputation and personal data.
"""
