"""Quality gates, table validation, referential integrity and star schema conventions."""
