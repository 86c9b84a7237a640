"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Documents have a `doc_id` key and a `text` column; vectors have a `vec_id` key and an `embedding` column.
- Operators that add columns preserve the input rows and columns, overwriting any existing column of
  the same name. Other operators read only the columns they specify.
- Empty input produces an empty result with the usual schema.
- All randomness is derived by hashing the data with a seed, so reruns and task retries are deterministic.

Nothing else in the library imports this subpackage.
"""
