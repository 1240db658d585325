"""Graph neural networks as DataFrame jobs: architectures, layers, scoring, training and checkpoints.

Layers operate on *vector tables*, which have one row per host with its ``node_id`` and a ``vector`` of floats or
doubles. Gradients are also represented as vector tables.
"""
