"""The profile table: viewing metrics and consent flags for each reachable user."""
