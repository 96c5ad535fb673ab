"""Reports on the warehouse tables."""
