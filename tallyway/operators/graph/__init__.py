"""Operators on weighted directed graphs, represented as ``(src, dst, weight)`` edge lists."""
