"""Column-level building blocks: time buckets, exact percentages, masks, geometry."""
