"""DataFrame plans: the warehouse load, reports, upkeep and point-of-sale jobs."""
