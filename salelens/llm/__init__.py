"""Operators that prepare large text collections for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``) or of embeddings, together with the query that
applies it to a whole table of a data set folder.  Python runs only inside
Spark tasks, on Arrow batches; Spark partitions, shuffles and joins the data.
"""
