"""User changelog processing: current users, user history and order enrichment."""
