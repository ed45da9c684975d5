"""Business KPIs computed from the gold tables. In column names, `ca` stands for revenue."""
