"""``DataFrame -> DataFrame`` operators of the picking report."""
