"""Feed file formats and output locations."""
