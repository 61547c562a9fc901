"""Input tables, stop lists, saved stage text and output locations."""
