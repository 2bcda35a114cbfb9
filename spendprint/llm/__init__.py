"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. This
package uses the library's shared helpers; nothing else in the library depends on it.
"""
