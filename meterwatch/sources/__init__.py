"""Reading landed tables and writing facts."""
