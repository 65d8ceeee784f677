"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

* ``packing``     - token pieces packed into sequences of fixed length
* ``counts``      - token counts under a unigram vocabulary, without the tokens
* ``token_files`` - token ids in a word-aligned binary format, and their reader
* ``mixing``      - sources mixed to target shares
* ``toxicity``    - a toxicity score learnt by weak supervision
* ``private``     - spans of personal data
* ``exact``       - groups of equal texts
* ``simhash``     - groups of near-equal texts
* ``sharding``    - shards of near-equal bytes, close in their metadata
* ``merkle``      - fingerprints that tell whether and where texts differ
* ``licenses``    - license notices, by ordered signature rules
* ``phrases``     - phrases whose words belong together, counted over FM-indexes
* ``manifest``    - a Merkle root of a dataset, with a proof for each row

``jobs`` applies them to the tables of a data folder.
"""
