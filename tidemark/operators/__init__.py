"""DataFrame -> DataFrame operators of the change-data-capture refresh."""
