"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with its own
parameters; ``encore.llm.jobs`` applies them to the delivered tables and reduces their
results to one row per document, page or query.
"""
