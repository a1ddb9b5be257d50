"""Identity resolution from anonymous devices to accounts. Ids are never linked across markets."""
