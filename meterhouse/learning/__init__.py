"""Trip models: tariffs, durations, tips, demand, the zone network and anomalies.

``trips`` is the fact table and ``zones`` is the zone dimension. Each model first aggregates the
trips in a single pass into a summary whose size is independent of the trip count. Iterative steps
run only on that summary.
"""
