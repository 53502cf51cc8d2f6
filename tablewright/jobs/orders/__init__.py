"""Jobs over trading orders: a wide event table with order families and parent-child hierarchies."""
