"""Operators that prepare text for training language models.

They clean, deduplicate, mix, tokenize, shard and archive a corpus. The rest of the library does
not depend on this package. The ``documents`` module defines their shared input contract.
"""
