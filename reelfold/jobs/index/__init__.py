"""Jobs that load, sync, export and restore the search index."""
