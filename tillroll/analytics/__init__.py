"""Store, menu, pricing and service analytics for management reporting."""
