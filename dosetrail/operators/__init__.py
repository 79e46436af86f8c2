"""DataFrame -> DataFrame operators over the landing zone."""
