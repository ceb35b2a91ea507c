"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

`join` provides the operators. `shingles` builds shingle sets and their count vectors, `rtree` finds
candidate pairs, `tiles` distributes that search across the cluster, and `components` groups the
matched pairs into connected components.
"""
