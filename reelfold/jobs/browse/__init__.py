"""Jobs that list, paginate and denormalize the catalogue."""
