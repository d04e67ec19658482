"""Loading and maintaining the four warehouse tables."""
