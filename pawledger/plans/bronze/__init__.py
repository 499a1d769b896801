"""Bronze layer: all raw records with their lineage, and the five entities extracted from them."""
