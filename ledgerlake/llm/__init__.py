"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with the same ``doc_id`` are treated as one document. So are all rows with a null ``doc_id``;
  that document ranks last when choosing which document to keep.
- Each input row produces one output row, and identical rows produce identical results. Empty input
  produces empty output.
- Other columns may have any name. Operators that return the input rows pass them through, and a
  result column replaces an input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning that executor's tasks.
"""
