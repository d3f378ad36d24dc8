"""Graph algorithms implemented with joins and aggregations.

Most take *memberships*: distinct (``id``, ``group``) rows, where two vertices are linked once per shared
group. A group of n members therefore needs n rows instead of n(n-1)/2 edges. Iterations checkpoint their
state to the shared scratch directory, so query plans stay small and a lost executor costs at most one iteration.
"""
