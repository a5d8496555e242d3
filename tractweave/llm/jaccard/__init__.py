"""Exact Jaccard similarity join on word shingles, using universe partitioning (Deng, Li, Wen and Feng, 2015).

Similar sets differ in only a few shingles. If shingles are hashed into more segments than that, two
similar sets must have a segment that matches exactly or after one deletion. The join has four stages:

1. ``sieve`` prefilters texts that share too few segments with any other text, dropping most of a corpus.
2. ``candidates`` indexes the segments and one-deletion neighbourhoods of the remaining texts. Each text
   probes the cheapest posting lists that are still guaranteed to contain all its matches.
3. ``verify`` co-locates the candidates in ``tiles`` and compares their actual words.
4. ``join`` runs these stages and assigns each cluster's first document to all members and their exact duplicates.

A shingle or segment hash collision only adds a candidate; it cannot cause a false or missed match.
"""
