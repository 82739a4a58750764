"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over a table of documents with a general interface;
``jobs`` holds the functions of ``(spark, tables_folder)`` that apply them to the
``documents`` table and return plain columns per document.
"""
