"""Operations that prepare text for training language models.

Each module is one operation over a table of documents, pages or conversations.
Operators take and return DataFrames; the functions taking ``(spark, data_dir)``
apply them to the stored tables.  Documents are rows of ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``; other columns are ignored.
"""
