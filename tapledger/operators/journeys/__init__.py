"""Cross-session attribution: allocating credit among the marketing touches that lead up to a purchase."""
