"""Readers: the raw feeds, CSV check-in files, the ticket database, the weather API
and the layers of the lake."""
