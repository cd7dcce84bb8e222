"""Operators that prepare text corpora for language-model training.

* ``warc``           -- write web archives and read them back in splits.
* ``html_text``      -- the main text of a web page.
* ``toxicity``       -- clause-level toxicity scores.
* ``near_duplicates`` -- SimHash fingerprints and groups of near copies.
* ``decontamination`` -- benchmark passages found in training texts.
* ``quality_model``  -- a readable additive quality classifier.
* ``quality_rules``  -- rule-based quality filtering in a cheap-first order.
* ``personal_data``  -- personal data and secrets, found and masked.
* ``token_counts``   -- token counts without a shuffle.
* ``byte_bpe``       -- byte-level BPE encoding and decoding.
* ``merkle``         -- one digest for a whole table, and a proof for every row.
* ``language_model`` -- language-model scores from a suffix tree over words.
* ``token_alignment`` -- how two tokenizers cut the same texts.

Each module has operators over columns or DataFrames and a ``*_job(spark, folder)``
function that runs one over the ``documents`` or ``pages`` table of a folder.
"""
