"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

``substring_dedup``   remove passages that already appear in an earlier document
``jaccard_join``      group near-duplicate documents and keep one per group
``quality_outliers``  reject documents that are outliers for their language and source
``toxicity``          score and drop toxic documents
``secret_scan``       find and redact credentials
``mixing``            sample to target proportions of sources, languages and topics
``context_mixing``    score texts in bits per byte; ``unigram`` is its baseline
``bpe``               encode and decode tokens
``chat``              rebuild conversations from an event log and render them
``neighbours``        search embeddings by cosine similarity
``jobs``              run each of these operators on a full table
"""
