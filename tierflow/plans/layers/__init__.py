"""Load orders from bronze into the silver and gold layers."""
