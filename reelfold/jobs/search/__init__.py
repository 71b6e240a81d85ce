"""Jobs that analyze and search the stored documents."""
