"""Inputs: landed tables, watchlists, the CSV snapshot archive and the distributed page fetcher."""
