"""Near-duplicate text detection with weighted MinHash.

``sketches`` computes TF-IDF weights for a text's word shingles and applies consistent weighted sampling,
``verification`` computes the weighted Jaccard similarity of texts that share an LSH bucket, and ``classes``
runs both to cluster a corpus.
"""
