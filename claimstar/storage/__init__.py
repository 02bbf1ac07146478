"""Storage layer: scratch tables, atomic multi-table commits and replaceable outputs."""
