"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

The operators take and return DataFrames; :mod:`platecast.llm.queries` applies each to its source table. Nothing else in
the library depends on this package.
"""
