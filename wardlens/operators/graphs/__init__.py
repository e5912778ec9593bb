"""Graph algorithms as iterative joins. Node ids are ``bigint`` and edges have endpoints ``a``, ``b``.

Each pass is checkpointed to shared storage, which truncates lineage and limits recomputation after
an executor failure to that executor's tasks. Edges of high-degree nodes are distributed across tasks
like any others, because nodes are only joined and aggregated, never collected into adjacency lists.
"""
