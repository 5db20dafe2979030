"""Entity resolution jobs for titles, catalog products and listings."""
