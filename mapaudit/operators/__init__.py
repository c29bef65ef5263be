"""Analyses of the entity table: unnesting, junctions, integrity, geometry, census."""
