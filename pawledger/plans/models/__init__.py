"""Machine learning models built on silver. Each is trained on historical data and scores a later, held-out period."""
