"""DataFrame -> DataFrame operators: deduplication, facts, cumulative snapshots,
bit masks, activity maps, reduced month arrays, the property graph and
engagement metrics. Keys, columns and dates are parameters."""

from . import activity_map, bitmask, cumulative, dedupe, engagement, facts, graph, reduced

__all__ = ["activity_map", "bitmask", "cumulative", "dedupe", "engagement", "facts", "graph", "reduced"]
