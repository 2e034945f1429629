"""DataFrame operators of the pacing analysis: calendar, guests, sales, discounts, baselines and KPIs."""
