"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing and archiving.

Operators are DataFrame transformations, one per module; ``queries`` applies them to the tables in a data folder.
They share these conventions:

- Words are delimited by ASCII whitespace, and null text is treated as empty.
- Columns that an operator does not use are ignored or passed through, regardless of their names.
- Data may be heavily skewed toward any source, label or duplicate group (see ``skew``).
- Reused results are materialized under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
