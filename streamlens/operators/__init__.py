"""``DataFrame -> DataFrame`` operators; none starts a query or collects rows."""
