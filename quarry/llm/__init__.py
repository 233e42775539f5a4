"""Preparation of training text for language models.

Each module is one operation over a table of documents, vectors or chat
turns; ``jobs`` holds the jobs that apply them to a folder of tables.
"""
