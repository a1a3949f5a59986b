"""LLM corpus preparation: text extraction, language identification, deduplication, cleaning and tokenisation.

Operators read only the specified columns, so other columns may have any name. Texts are always processed in full,
without truncation. Nothing else in postlens depends on this package.
"""
