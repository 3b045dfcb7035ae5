"""Readers and writers for sheets, data lake zones and warehouse tables."""
