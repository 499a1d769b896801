"""Entity resolution for people and pets registered under multiple IDs."""
