"""Operators for preparing text corpora: search, deduplication, filtering, mixing and sharding.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables of a folder.
"""
