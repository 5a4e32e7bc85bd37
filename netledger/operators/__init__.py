"""DataFrame operators of the inventory, grouped by concern."""
