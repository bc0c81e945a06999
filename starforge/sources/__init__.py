"""Sources: raw tables, the file stage, CSV drops."""
