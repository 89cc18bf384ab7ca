"""Graph algorithms with zones as nodes and the routes between them as edges.

Trips are first aggregated to one row per route. Each algorithm then runs as iterative joins, regardless of
graph size, and checkpoints its state to shared storage every few iterations.
"""
