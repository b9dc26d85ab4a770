"""The 57 operational reports, one module per folder."""
