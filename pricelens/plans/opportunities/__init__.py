"""Jobs that identify pricing and assortment opportunities."""
