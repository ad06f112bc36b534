"""Prepare a language model training corpus, from crawled pages to shards of token IDs.

Every operator takes and returns DataFrames. The rest of the library does not depend on them.
"""
