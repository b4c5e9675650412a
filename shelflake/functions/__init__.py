"""Column-level functions (``parsing``) and the per-page card reader (``cards``)."""
