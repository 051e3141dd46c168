"""Text corpus preprocessing for language model training.

``language_id``      language identification
``url_filter``       URL allowlist and blocklist filtering
``fingerprints``     sketches for estimating text containment
``near_duplicates``  near-duplicate document clustering
``repeated_spans``   deduplication of repeated text spans
``vector_search``    nearest-neighbour search by inner product
``chat_format``      formatting conversations as training examples
``byte_bpe``         byte-level BPE encoding and decoding
``packing``          packing tokens into fixed-length sequences
``warc``             dictionary-compressed web archives

An operator that adds columns to a table replaces columns of the same name and keeps all others. Nothing else in
the library depends on this package. ``python -m churnworks.llm`` applies any operator to a Parquet table.
"""
