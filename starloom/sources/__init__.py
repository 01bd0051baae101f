"""Reading extracts and writing warehouse tables."""
