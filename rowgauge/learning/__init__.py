"""Models that suggest corrections for deals. They publish suggestions and never modify the deals."""
