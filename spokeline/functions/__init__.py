"""Column expressions: parsing, cleansing, geometry, ratios and time handling."""
