"""Revenue, buyer, basket, seller and delivery analytics built on the silver tables."""
