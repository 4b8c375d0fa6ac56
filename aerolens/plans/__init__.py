"""The analyses: lazy DataFrame transformations over the feed tables."""
