"""Operators that prepare text corpora for language-model training.

* ``language_id``      -- language of each text by error-correcting output codes
* ``line_dedup``       -- repeated runs of lines, found by content-defined chunks
* ``near_dedup``       -- near-duplicate documents by similarity sketches
* ``passage_dedup``    -- fuzzy repeated passages by chained word seeds
* ``decontamination``  -- benchmark items quoted in documents
* ``url_filter``       -- allow and block rules for URLs in a Bloom filter cascade
* ``quality_rules``    -- cheapest-first cascade of document rules
* ``quality_model``    -- additive quality model with pairwise interactions
* ``token_counts``     -- unigram token counts over a shared prefix trie
* ``mixing``           -- whole-document copies that meet per-source word targets
* ``collocations``     -- each language's strongest phrases by branch-and-bound growth
* ``spelling``         -- words one edit apart, grouped around their usual spelling
* ``packing``          -- token ids of documents in training sequences of a fixed length

Each operator takes DataFrames and names the columns it reads; any other
column passes through or is left out as its docstring says.  ``jobs`` applies
the operators to the tables of a folder.
"""
