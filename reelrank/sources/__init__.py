"""Reading tables and CSV deliveries, and storing results."""
