"""Find creators in search pages and match their handles across platforms."""
