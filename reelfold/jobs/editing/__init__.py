"""Jobs that validate and edit the catalogue and user accounts."""
