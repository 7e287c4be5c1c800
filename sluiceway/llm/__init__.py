"""Prepare text corpora and embeddings for language model training.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id`
and an `embedding`. These conventions apply unless a function documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with null ids.
- Empty input produces an empty result with the usual output schema.
- Functions named `with_...` preserve the input columns, overwriting any that share a name with an
  output column. Other functions read only the columns they specify.
"""
