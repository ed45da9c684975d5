"""Geospatial analyses: robust zip prefix coordinates, seller coverage and delivery regions."""
