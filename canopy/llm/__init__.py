"""Preparing training text: deduplication, scoring, counting and mixing.

Each module holds one operator on a table of documents (doc_id, text, ...);
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this subpackage.
"""
