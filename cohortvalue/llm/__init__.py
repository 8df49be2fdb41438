"""Text corpus preparation for language-model training: archives, filtering, deduplication, search and tokenization.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, operators process texts without
truncation, treat null text as empty and invalid UTF-8 as U+FFFD, keep duplicate rows and null ids, return no rows for
empty input, and overwrite any input column that has the same name as an output column.
"""
