"""Graph analytics for account connectivity and money flow."""
