"""Read extracts and raw API responses, and store tables, manifests and change logs."""
