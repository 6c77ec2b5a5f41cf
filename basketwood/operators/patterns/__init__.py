"""Frequent itemsets and association rules.

This package uses three common schemas:

* Baskets have ``items``, an array of distinct non-null strings. An optional ``copies`` column
  holds the number of baskets the row represents.
* Itemsets have ``items`` in code point order and ``freq``, the number of baskets that contain
  all of them (the support count).
* Rules have an ``antecedent`` in code point order, a single ``consequent`` item, their joint
  support count ``freq`` and a ``confidence``.
"""
