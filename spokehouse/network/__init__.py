"""Station network analysis: proximity and bike flows between stations."""
