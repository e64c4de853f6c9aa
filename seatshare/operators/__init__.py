"""Composite operators built from DataFrame primitives: group totals, ranking,
reshaping, kernel density, map projection and colour scales."""
