"""Models trained on orders. Those that take a cutoff date train only on data from before it."""
