"""Prepare text corpora for training language models: archive, filter, deduplicate, mix and tokenize.

The operators take documents with the columns ``doc_id`` and ``text``. Nothing else in the library imports this
package.
"""
