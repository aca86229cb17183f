"""Coverage analysis below state level: grid cells, physical sites and DC fast reachability."""
