"""Detect benchmark contamination in training documents.

``index`` builds a BM25 index of the test items, ``wand`` searches it with block-max WAND, and ``screening`` queries
it with every passage of every document and verifies each candidate against the item's question and answer.
"""
