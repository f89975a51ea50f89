"""Column-level building blocks: WKB codec, geometry and grid expressions, SQL text rules."""
