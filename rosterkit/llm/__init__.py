"""Operations that prepare text corpora for training language models.

``shingle_join``       links documents whose five-word shingle sets are nearly equal
``chat_repair``        repairs the roles of conversations at least cost and renders them
``passages``           finds passages that repeat, exactly or nearly, across documents
``bpe``                byte-level BPE encoding and decoding
``weighted_signature`` fingerprints whose agreement estimates generalised Jaccard similarity
``shuffled_shards``    shuffles a table of any size into equal shards
``language``           language identification trained on labelled rows
``toxicity``           toxicity scores from compression lengths
``mixing``             mixes sources to target weights
``exact_copies``       finds equal texts and keeps one of each
``lexical_search``     finds the documents that match query texts best
``token_counts``       counts the tokens of whole texts with finite-state transducers
``centroids``          groups embeddings around centroids

Functions taking ``(spark, root)`` read the tables under ``root``; the others take DataFrames.
"""
