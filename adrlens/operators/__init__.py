"""DataFrame -> DataFrame operators over report tables."""
