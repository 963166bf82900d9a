"""Preparation of language-model training data: filtering, de-duplication, extraction and encoding
of documents, web pages and conversations. Each module holds one operator; ``jobs`` applies them to
the tables of a folder."""
