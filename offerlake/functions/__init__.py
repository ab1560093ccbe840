"""Column expressions shared by every job (dates, offers, maps, checks)."""
