"""Bills with their history, signatures and groupings."""
