"""Operators that prepare text for training language models.

Each module holds one operator with its own interface over DataFrames:

* ``sharding``          - contiguous shards of near-equal size
* ``text_search``       - exact BM25 top-k search
* ``vector_neighbours`` - near-duplicate embeddings by neighbour-graph refinement
* ``hidden_markov``     - a hidden Markov language model and text likelihoods
* ``pieces``            - sampled subword segmentation and lossless decoding
* ``page_text``         - the main text of HTML pages
* ``repeated_passages`` - removal of passages already seen in earlier documents
* ``mixing``            - source mixing to target weights
* ``language``          - language identification
* ``fuzzy_fingerprints`` - near-duplicate documents by SimHash
* ``conversation_repair`` - the cheapest repair of damaged conversations
* ``whitening``         - principal components of embeddings at unit variance
* ``packing``           - documents packed into token sequences of one capacity

``queries`` applies them to the stored tables.
"""
