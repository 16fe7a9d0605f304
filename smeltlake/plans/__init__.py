"""Entry points that run whole zones in dependency order."""
