"""Change tracking: owner history, time travel on silver tables, and rollback of faulty deliveries."""
