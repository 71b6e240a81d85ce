"""Models that predict missing catalogue metadata: genres, ratings, roles and topics."""
