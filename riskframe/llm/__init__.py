"""Prepare text corpora for language model training.

Operators take documents as a DataFrame with a bigint `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, every input row produces a result (including duplicate rows), empty
input produces empty output, and texts are never truncated. Reports ignore extra columns; filters pass them
through unchanged, regardless of their names.

Nothing outside this subpackage depends on it.
"""
