"""Layer builders, layer storage and whole refresh runs."""
