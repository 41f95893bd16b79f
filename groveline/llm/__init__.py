"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, plus ``lang`` or
``source`` where documented. Shared terminology is defined in the ``documents`` module. Nothing else
in the library depends on this package.
"""
