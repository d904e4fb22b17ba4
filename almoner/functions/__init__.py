"""Column functions: periods, money, hashing ranks and scores."""
