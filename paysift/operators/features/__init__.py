"""Payment-level, account-level and graph features for valid payments."""
