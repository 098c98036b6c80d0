"""Jobs that prepare text for training language models.

Each module holds one operator over a table of documents (or vectors), with a
``*_job(spark, folder)`` function that runs it on the tables of a folder. The
operators share two conventions. Documents are rows with a whole-number
``doc_id`` and a ``text``; other columns are ignored unless an operator
returns whole documents. A null text counts as empty.
"""
