"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix and shard.

Nothing else in the library depends on this package.
"""
