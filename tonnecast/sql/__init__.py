"""SQL interface: run scripts against the loaded tables and call per-series models as table functions."""
