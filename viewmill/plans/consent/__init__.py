"""User consent state and history, derived from the consent message log."""
