"""Report definitions as lazy DataFrame plans, published by jobs."""
