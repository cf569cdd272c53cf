"""Graph analyses of the route network and of passenger relationships."""
