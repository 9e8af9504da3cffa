"""Training data preparation for language models.

``toxicity``, ``language``       filters trained on labelled documents
``url_filter``                   URL-based allowlist and blocklist filtering
``simhash``                      near-duplicate clustering
``pseudonyms``                   format-preserving pseudonymization of personal data
``chunk_reuse``, ``unigram``     tokenization and token counting
``packing``, ``sharding``        sequence packing and balanced sharding
``learned_index``, ``maxscore``  approximate and exact inner product search
``prefix_trie``                  shared conversation prefixes
``manifest``                     dataset Merkle root and per-row inclusion proofs
``queries``                      most of the above applied to the sample tables with default settings

Nothing else in the library imports this package.
"""
