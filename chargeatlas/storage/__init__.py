"""Storage layer: warehouse tables, JSON files and shared scratch space."""
